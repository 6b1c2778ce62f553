-- uses: north_power_forwards, on_peak_daily_dart
WITH e AS (SELECT * FROM north_power_forwards WHERE contract = 'END' AND trade_date > DATE '2018-01-01'),
l14 AS (SELECT strip AS d, settlement_price AS p FROM e WHERE strip - trade_date = 14),
l7 AS (SELECT strip AS d, settlement_price AS p FROM e WHERE strip - trade_date = 7),
l0 AS (SELECT strip AS d, settlement_price AS p FROM e WHERE strip = trade_date),
op AS (SELECT CAST(start_time AS DATE) AS d, north_da FROM on_peak_daily_dart)
SELECT l0.d AS trade_date, CAST(l0.d - INTERVAL 14 DAY AS DATE) AS second_trade_date,
       l0.d AS spot_date, l14.p AS second_week, l0.p AS spot_price, l7.p AS first_week,
       op.north_da, l14.p - l0.p AS basis, l14.p - l7.p AS basis_2_1, l14.p - op.north_da AS basis_da
FROM l0 JOIN l14 ON l0.d = l14.d JOIN l7 ON l0.d = l7.d JOIN op ON l0.d = op.d
