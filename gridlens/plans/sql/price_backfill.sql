-- uses: hourly_price_grid
SELECT pcid, hour_start, value,
       first_value(value IGNORE NULLS) OVER (PARTITION BY pcid ORDER BY hour_start
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled_value
FROM hourly_price_grid
