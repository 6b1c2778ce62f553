-- uses: gas_nearby_contracts, north_heat_rate
SELECT g.date, g.strip_date AS gas_strip_date, g.settlement_price AS gas_price,
       h.strip_date AS hr_strip_date, h.settlement_price AS hr
FROM gas_nearby_contracts g JOIN north_heat_rate h ON g.date = h.date
