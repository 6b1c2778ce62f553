WITH quotes AS (
  SELECT curve_id, trade_date, avg(settlement_price) AS price FROM forward_prices
  WHERE settlement_price IS NOT NULL AND NOT isnan(settlement_price) GROUP BY ALL
), days AS (
  SELECT curve_id, CAST(trade_date + age AS DATE) AS date, price, trade_date FROM quotes, (SELECT CAST(unnest(range(6)) AS INT) AS age)
)
SELECT d.curve_id, d.date, arg_max(price, trade_date) AS mark, max(trade_date) AS quote_date,
       d.date - max(trade_date) AS age_days
FROM days d LEFT JOIN forwards f ON d.curve_id = f.curve_id
WHERE f.expiration_date IS NULL OR d.date <= f.expiration_date
GROUP BY d.curve_id, d.date
