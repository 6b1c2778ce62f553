-- uses: on_peak_daily_dart
SELECT CAST(start_time AS DATE) AS date, north_dart,
       CASE WHEN count(north_dart) OVER w = 15 THEN avg(north_dart) OVER w END AS dart_ma15
FROM on_peak_daily_dart
WINDOW w AS (ORDER BY start_time ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
