-- uses: fixed_lead_price, on_peak_daily_dart
WITH q AS (
  SELECT trade_date, avg(settlement_price) AS forward_price
  FROM fixed_lead_price WHERE trade_date >= DATE '2019-01-01' GROUP BY 1
),
j AS (
  SELECT q.*, o.north_da, o.north_dart, q.forward_price - o.north_da AS spread,
         q.trade_date BETWEEN DATE '2021-02-13' AND DATE '2021-02-19' AS storm
  FROM q JOIN on_peak_daily_dart o ON CAST(o.start_time AS DATE) = q.trade_date
),
f AS (
  SELECT *, -16 * ((-100) * spread + (-100) * north_dart) AS pnl,
         coalesce(abs(spread) >= 5000, false) AS outlier
  FROM j
),
c AS (SELECT *, NOT storm AND NOT outlier AS counted FROM f)
SELECT trade_date, forward_price, north_da, north_dart, spread, pnl, storm, outlier, counted,
       CASE WHEN counted AND pnl IS NOT NULL THEN
         sum(CASE WHEN counted THEN pnl END) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) END AS cum_pnl
FROM c
