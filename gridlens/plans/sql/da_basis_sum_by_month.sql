-- uses: power_gas_basis
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(trade_date)) AS DATE),
         CAST(date_trunc('month', max(trade_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM power_gas_basis
),
s AS (SELECT last_day(trade_date) AS month_end, sum(basis_da) AS v FROM power_gas_basis GROUP BY 1)
SELECT CAST(year(m.month_end) AS INTEGER) AS year, CAST(month(m.month_end) AS INTEGER) AS month,
       coalesce(s.v, 0.0) AS basis_da
FROM months m LEFT JOIN s ON m.month_end = s.month_end
WHERE m.month_end < DATE '2023-01-01'
