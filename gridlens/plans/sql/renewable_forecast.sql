WITH obs AS (
  SELECT o.start_time, c.type, o.fcid, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM forecast_obs o JOIN forecast_curves c ON o.fcid = c.fcid
  WHERE o.fcid IN (32, 33, 35, 36, 38, 39, 41, 42, 44, 45, 108, 109)
)
SELECT start_time, type,
  avg(value) FILTER (WHERE fcid IN (35, 36)) AS coastal,
  avg(value) FILTER (WHERE fcid IN (44, 45)) AS north,
  avg(value) FILTER (WHERE fcid IN (32, 33)) AS panhandle,
  avg(value) FILTER (WHERE fcid IN (38, 39)) AS south,
  avg(value) FILTER (WHERE fcid IN (108, 109)) AS system_wide,
  avg(value) FILTER (WHERE fcid IN (41, 42)) AS west
FROM obs WHERE start_time IS NOT NULL AND value IS NOT NULL AND type IS NOT NULL
GROUP BY start_time, type
