-- uses: dart_spread
SELECT last_day(CAST(start_time AS DATE)) AS month_end, CAST(hour(start_time) + 1 AS INTEGER) AS he,
       avg(north_da) AS north_da, avg(north_rt) AS north_rt, avg(north_dart) AS north_dart,
       count(north_dart) AS n
FROM dart_spread GROUP BY 1, 2
