-- uses: gas_nearby_contracts, storage_seasonal_norm
WITH daily AS (
  SELECT report_date AS d, avg(CASE WHEN isnan(inventory) THEN NULL ELSE inventory END) AS inventory
  FROM gas_storage GROUP BY 1
),
b AS (SELECT min(report_date) AS lo, max(report_date) AS hi FROM gas_storage)
SELECT g.date, daily.inventory, n.sma5yr, daily.inventory - n.sma5yr AS storage_delta
FROM gas_nearby_contracts g
CROSS JOIN b
JOIN storage_seasonal_norm n ON n.date = g.date
LEFT JOIN daily ON daily.d = g.date
WHERE g.date BETWEEN b.lo AND b.hi
