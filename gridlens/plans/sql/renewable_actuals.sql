WITH obs AS (
  SELECT o.start_time, c.type, o.fcid, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM forecast_obs o JOIN forecast_curves c ON o.fcid = c.fcid
  WHERE o.fcid BETWEEN 22 AND 27 OR o.fcid IN (46, 106)
)
SELECT start_time, type,
  avg(value) FILTER (WHERE fcid = 24) AS coastal,
  avg(value) FILTER (WHERE fcid = 27) AS north,
  avg(value) FILTER (WHERE fcid = 23) AS panhandle,
  avg(value) FILTER (WHERE fcid = 25) AS south,
  avg(value) FILTER (WHERE fcid IN (22, 106)) AS system_wide,
  avg(value) FILTER (WHERE fcid = 46) AS system_wide_1,
  avg(value) FILTER (WHERE fcid = 26) AS west
FROM obs WHERE start_time IS NOT NULL AND value IS NOT NULL AND type IS NOT NULL
GROUP BY start_time, type
