-- uses: north_power_forwards, on_peak_daily_dart
WITH q AS (
  SELECT contract, strip, trade_date, avg(settlement_price) AS quote FROM north_power_forwards
  WHERE contract IN ('END', 'NED') AND trade_date > DATE '2018-01-01' GROUP BY ALL
),
p AS (
  SELECT contract, date_diff('day', trade_date, strip) AS lead_days, quote - north_da AS premium
  FROM q JOIN on_peak_daily_dart o ON CAST(o.start_time AS DATE) = strip
)
SELECT contract, CAST(lead_days AS INTEGER) AS lead_days, count(*) AS n, avg(premium) AS mean_premium,
       count(*) FILTER (premium > 0) / count(*) AS positive_share, min(premium) AS worst_premium
FROM p WHERE premium IS NOT NULL AND lead_days >= 0 GROUP BY ALL
