-- uses: on_peak_daily_dart
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(start_time)),
         date_trunc('month', max(start_time)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM on_peak_daily_dart
),
s AS (
  SELECT last_day(CAST(start_time AS DATE)) AS month_end, avg(north_dart) AS v
  FROM on_peak_daily_dart GROUP BY 1
)
SELECT CAST(year(m.month_end) AS INTEGER) AS year, CAST(month(m.month_end) AS INTEGER) AS month,
       s.v AS north_dart
FROM months m LEFT JOIN s ON m.month_end = s.month_end
