-- uses: forward_basis
WITH w AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 6 DAY AS DATE) AS week_end,
         avg(second_week) AS second_week, avg(spot_price) AS spot_price,
         avg(first_week) AS first_week, avg(north_da) AS north_da, avg(basis) AS basis,
         avg(basis_2_1) AS basis_2_1, avg(basis_da) AS basis_da
  FROM forward_basis WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2023-02-07'
  GROUP BY 1
)
SELECT * FROM w
WHERE spot_price < 5000 AND second_week IS NOT NULL AND first_week IS NOT NULL
  AND north_da IS NOT NULL AND basis IS NOT NULL AND basis_2_1 IS NOT NULL AND basis_da IS NOT NULL
