-- uses: forward_basis, gas_calendar_spreads
SELECT b.trade_date, b.second_week, b.first_week, b.spot_price, b.north_da, b.basis, b.basis_2_1,
       b.basis_da, g.settlement_price AS gas_price, g.second_nearest, g.third_nearest,
       g.nat_gas_basis, g.nat_gas_basis_2
FROM forward_basis b JOIN gas_calendar_spreads g ON b.trade_date = g.date
