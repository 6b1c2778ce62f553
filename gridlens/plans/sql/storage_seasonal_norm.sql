WITH daily AS (
  SELECT report_date AS d, avg(CASE WHEN isnan(inventory) THEN NULL ELSE inventory END) AS v
  FROM gas_storage GROUP BY 1
),
months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(d)) AS DATE),
         CAST(date_trunc('month', max(d)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM daily
),
mv AS (SELECT last_day(d) AS month_end, avg(v) AS v FROM daily GROUP BY 1),
monthly AS (SELECT m.month_end, mv.v FROM months m LEFT JOIN mv ON m.month_end = mv.month_end),
normed AS (
  SELECT a.month_end, a.v AS monthly_inventory,
         (SELECT CASE WHEN count(b.v) = 5 THEN avg(b.v) END FROM monthly b
          WHERE month(b.month_end) = month(a.month_end)
            AND year(b.month_end) BETWEEN year(a.month_end) - 4 AND year(a.month_end)) AS sma5yr
  FROM monthly a
),
kept AS (SELECT * FROM normed WHERE month_end BETWEEN DATE '2018-01-01' AND DATE '2025-01-31'),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(month_end) FROM kept),
         (SELECT max(month_end) FROM kept), INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT days.date, k.monthly_inventory, k.sma5yr
FROM days JOIN kept k ON last_day(days.date) = k.month_end
