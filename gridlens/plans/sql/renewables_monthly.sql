-- uses: renewables_daily
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(start_time)),
         date_trunc('month', max(start_time)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM renewables_daily
),
s AS (
  SELECT last_day(CAST(start_time AS DATE)) AS month_end, avg(wind_rt) AS w, avg(solar_rt) AS so
  FROM renewables_daily GROUP BY 1
)
SELECT m.month_end, s.w / 1000 AS wind_gw, s.so / 1000 AS solar_gw
FROM months m LEFT JOIN s ON m.month_end = s.month_end
