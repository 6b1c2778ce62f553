-- uses: on_peak_daily_dart, gas_and_heat_rate
SELECT g.date, o.north_da, g.gas_price,
       CASE WHEN g.gas_price <> 0 THEN o.north_da / g.gas_price END AS implied_hr,
       g.hr AS quoted_hr,
       CASE WHEN g.gas_price <> 0 THEN o.north_da / g.gas_price END - g.hr AS hr_gap
FROM gas_and_heat_rate g JOIN on_peak_daily_dart o ON CAST(o.start_time AS DATE) = g.date
