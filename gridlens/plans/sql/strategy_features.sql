-- uses: short_hedge_table, renewables_daily, gas_and_heat_rate
WITH g AS (SELECT date, avg(gas_price) AS gas_price, avg(hr) AS hr FROM gas_and_heat_rate GROUP BY date)
SELECT s.trade_date, s.north_dart, s.spread, r.wind_rt, r.wind_ma15, r.solar_rt, r.solar_ma15,
       g.gas_price, g.hr, r.wind_rt + r.solar_rt AS total_inter
FROM short_hedge_table s
JOIN renewables_daily r ON CAST(r.start_time AS DATE) = s.trade_date
JOIN g ON g.date = s.trade_date
WHERE s.counted
