WITH obs AS (
  SELECT fcid, start_time, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM forecast_obs
  WHERE fcid BETWEEN 110 AND 117 OR fcid BETWEEN 119 AND 123
)
SELECT start_time,
  avg(value) FILTER (WHERE fcid = 110) AS wz_coast,
  avg(value) FILTER (WHERE fcid = 111) AS wz_east,
  avg(value) FILTER (WHERE fcid = 112) AS wz_far_west,
  avg(value) FILTER (WHERE fcid = 113) AS wz_north,
  avg(value) FILTER (WHERE fcid = 114) AS wz_north_c,
  avg(value) FILTER (WHERE fcid = 115) AS wz_southern,
  avg(value) FILTER (WHERE fcid = 116) AS wz_south_c,
  avg(value) FILTER (WHERE fcid = 117) AS wz_west,
  avg(value) FILTER (WHERE fcid = 119) AS north,
  avg(value) FILTER (WHERE fcid = 120) AS south,
  avg(value) FILTER (WHERE fcid = 121) AS west,
  avg(value) FILTER (WHERE fcid = 122) AS houston,
  avg(value) FILTER (WHERE fcid = 123) AS total
FROM obs WHERE start_time IS NOT NULL AND value IS NOT NULL
GROUP BY start_time
