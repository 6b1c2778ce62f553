-- uses: storage_delta
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(date)) AS DATE),
         CAST(date_trunc('month', max(date)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM storage_delta
),
s AS (SELECT last_day(date) AS month_end, avg(inventory) AS v FROM storage_delta GROUP BY 1)
SELECT CAST(year(m.month_end) AS INTEGER) AS year, CAST(month(m.month_end) AS INTEGER) AS month,
       s.v AS inventory
FROM months m LEFT JOIN s ON m.month_end = s.month_end
WHERE m.month_end < DATE '2023-02-01'
