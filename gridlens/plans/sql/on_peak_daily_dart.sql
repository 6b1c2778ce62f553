-- uses: dart_spread
WITH kept AS (
  SELECT * FROM dart_spread WHERE hour(start_time) + 1 BETWEEN 7 AND 22
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(start_time AS DATE)), max(CAST(start_time AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS d FROM kept
),
daily AS (
  SELECT CAST(start_time AS DATE) AS d, avg(north_rt) AS north_rt, avg(north_da) AS north_da,
         avg(north_dart) AS north_dart, avg(CAST(hour(start_time) + 1 AS DOUBLE)) AS hour
  FROM kept GROUP BY 1
)
SELECT CAST(days.d AS TIMESTAMP) AS start_time, daily.north_rt, daily.north_da, daily.north_dart,
       daily.hour
FROM days LEFT JOIN daily ON days.d = daily.d
