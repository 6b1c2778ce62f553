WITH daily AS (
  SELECT curve_id, trade_date, avg(settlement_price) AS price FROM forward_prices
  WHERE settlement_price IS NOT NULL GROUP BY 1, 2
),
names AS (
  SELECT f.curve_id, c.name AS contract FROM forwards f
  LEFT JOIN forward_codes c ON c.kind = 'contract' AND c.code_id = f.contract_id
)
SELECT d.curve_id, n.contract, d.trade_date, d.price,
       lag(d.trade_date) OVER (PARTITION BY d.curve_id ORDER BY d.trade_date) AS prev_trade_date,
       d.price - lag(d.price) OVER (PARTITION BY d.curve_id ORDER BY d.trade_date) AS change
FROM daily d LEFT JOIN names n ON d.curve_id = n.curve_id
