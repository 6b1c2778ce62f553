-- uses: weekly_basis
WITH m AS (
  SELECT last_day(week_end) AS month_end, avg(basis) AS basis, avg(basis_2_1) AS basis_2_1
  FROM weekly_basis GROUP BY 1
)
SELECT CAST(year(month_end) AS INTEGER) AS year, CAST(month(month_end) AS INTEGER) AS month, basis
FROM m WHERE basis_2_1 < 5000 AND month_end < DATE '2023-01-01'
