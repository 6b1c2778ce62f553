-- uses: day_ahead_hub_prices, real_time_hub_prices
SELECT start_time,
       west_da - north_da AS west_north_da, west_rt - north_rt AS west_north_rt,
       south_da - north_da AS south_north_da, south_rt - north_rt AS south_north_rt,
       houston_da - north_da AS houston_north_da, houston_rt - north_rt AS houston_north_rt
FROM day_ahead_hub_prices FULL JOIN real_time_hub_prices USING (start_time)
