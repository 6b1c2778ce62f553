-- uses: real_time_hub_prices, day_ahead_hub_prices
SELECT r.start_time, r.north_rt, r.west_rt, r.south_rt, r.houston_rt,
       d.north_da, d.west_da, d.south_da, d.houston_da,
       d.north_da - r.north_rt AS north_dart, d.west_da - r.west_rt AS west_dart,
       d.south_da - r.south_rt AS south_dart, d.houston_da - r.houston_rt AS houston_dart
FROM real_time_hub_prices r JOIN day_ahead_hub_prices d ON r.start_time = d.start_time
