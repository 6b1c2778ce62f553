-- uses: renewable_actuals
WITH s AS (
  SELECT type, start_time, system_wide AS v,
         CASE WHEN count(system_wide) OVER w = 15 THEN avg(system_wide) OVER w END AS ma
  FROM renewable_actuals WHERE type IN ('WindPowerActuals', 'SolarPowerActuals')
  WINDOW w AS (PARTITION BY type ORDER BY start_time ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
),
d AS (SELECT type, CAST(start_time AS DATE) AS day, avg(v) AS v, avg(ma) AS ma FROM s GROUP BY 1, 2)
SELECT CAST(w.day AS TIMESTAMP) AS start_time, w.v AS wind_rt, w.ma AS wind_ma15,
       so.v AS solar_rt, so.ma AS solar_ma15
FROM d w JOIN d so ON w.day = so.day
WHERE w.type = 'WindPowerActuals' AND so.type = 'SolarPowerActuals'
  AND w.v IS NOT NULL AND w.ma IS NOT NULL AND so.v IS NOT NULL AND so.ma IS NOT NULL
