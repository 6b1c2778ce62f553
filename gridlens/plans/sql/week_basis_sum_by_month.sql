-- uses: weekly_basis
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(week_end)) AS DATE),
         CAST(date_trunc('month', max(week_end)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM weekly_basis
),
s AS (SELECT last_day(week_end) AS month_end, sum(basis_2_1) AS v FROM weekly_basis GROUP BY 1)
SELECT CAST(year(m.month_end) AS INTEGER) AS year, CAST(month(m.month_end) AS INTEGER) AS month,
       coalesce(s.v, 0.0) AS basis_2_1
FROM months m LEFT JOIN s ON m.month_end = s.month_end
WHERE m.month_end < DATE '2023-01-01'
