WITH obs AS (
  SELECT fcid, start_time, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM forecast_obs
  WHERE fcid BETWEEN 1 AND 8 AND fcid IN (SELECT fcid FROM forecast_curves)
)
SELECT start_time,
  avg(value) FILTER (WHERE fcid = 1) AS coast,
  avg(value) FILTER (WHERE fcid = 2) AS east,
  avg(value) FILTER (WHERE fcid = 3) AS far_west,
  avg(value) FILTER (WHERE fcid = 4) AS north,
  avg(value) FILTER (WHERE fcid = 5) AS north_central,
  avg(value) FILTER (WHERE fcid = 6) AS south_central,
  avg(value) FILTER (WHERE fcid = 7) AS southern,
  avg(value) FILTER (WHERE fcid = 8) AS west
FROM obs WHERE start_time IS NOT NULL AND value IS NOT NULL
GROUP BY start_time
