-- uses: on_peak_daily_dart
SELECT CAST(start_time AS DATE) AS date, north_dart,
       CASE WHEN north_dart IS NOT NULL THEN
         sum(north_dart) OVER (ORDER BY start_time ROWS UNBOUNDED PRECEDING) END AS cum_dart
FROM on_peak_daily_dart
