WITH obs AS (
  SELECT fcid, start_time, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM forecast_obs
  WHERE fcid BETWEEN 9 AND 19 OR fcid = 21
)
SELECT start_time,
  avg(value) FILTER (WHERE fcid IN (9, 16)) AS north,
  avg(value) FILTER (WHERE fcid = 10) AS south,
  avg(value) FILTER (WHERE fcid = 11) AS west,
  avg(value) FILTER (WHERE fcid = 12) AS houston,
  avg(value) FILTER (WHERE fcid = 13) AS coast,
  avg(value) FILTER (WHERE fcid = 14) AS east,
  avg(value) FILTER (WHERE fcid = 15) AS far_west,
  avg(value) FILTER (WHERE fcid = 17) AS north_central,
  avg(value) FILTER (WHERE fcid = 18) AS south_central,
  avg(value) FILTER (WHERE fcid = 19) AS southern,
  avg(value) FILTER (WHERE fcid = 21) AS system
FROM obs WHERE start_time IS NOT NULL AND value IS NOT NULL
GROUP BY start_time
