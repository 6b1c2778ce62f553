-- uses: strategy_features
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(trade_date)) AS DATE),
         CAST(date_trunc('month', max(trade_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM strategy_features
),
m AS (
  SELECT last_day(trade_date) AS month_end, avg(spread) AS spread, avg(total_inter) AS total_inter
  FROM strategy_features GROUP BY 1
),
g AS (SELECT months.month_end, m.spread, m.total_inter FROM months LEFT JOIN m USING (month_end))
SELECT month_end, spread,
       CASE WHEN spread IS NOT NULL THEN
         sum(spread) OVER (ORDER BY month_end ROWS UNBOUNDED PRECEDING) END AS cum_spread,
       total_inter / 1000 AS total_inter_gw
FROM g
