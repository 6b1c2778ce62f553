-- uses: power_gas_basis
WITH w AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 6 DAY AS DATE) AS week_end,
    avg(second_week) AS second_week, avg(first_week) AS first_week, avg(spot_price) AS spot_price,
    avg(north_da) AS north_da, avg(basis) AS basis, avg(basis_2_1) AS basis_2_1,
    avg(basis_da) AS basis_da, avg(gas_price) AS gas_price, avg(second_nearest) AS second_nearest,
    avg(third_nearest) AS third_nearest, avg(nat_gas_basis) AS nat_gas_basis,
    avg(nat_gas_basis_2) AS nat_gas_basis_2
  FROM power_gas_basis WHERE trade_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-06'
  GROUP BY 1
)
SELECT * FROM w WHERE COLUMNS(*) IS NOT NULL
