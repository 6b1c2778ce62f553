-- uses: gas_forward_curve
WITH g AS (
  SELECT trade_date, strip, settlement_price,
         CAST(date_trunc('month', trade_date) AS DATE) AS m0 FROM gas_forward_curve
),
l1 AS (SELECT trade_date, strip, settlement_price FROM g WHERE strip = CAST(m0 + INTERVAL 1 MONTH AS DATE)),
l2 AS (SELECT trade_date, strip, settlement_price FROM g WHERE strip = CAST(m0 + INTERVAL 2 MONTH AS DATE)),
l3 AS (SELECT trade_date, strip, settlement_price FROM g WHERE strip = CAST(m0 + INTERVAL 3 MONTH AS DATE))
SELECT l1.trade_date AS date, l1.strip AS strip_date, l1.settlement_price,
       l2.strip AS strip_date_2, l2.settlement_price AS second_nearest,
       l3.strip AS strip_date_3, l3.settlement_price AS third_nearest
FROM l1 JOIN l2 ON l1.trade_date = l2.trade_date JOIN l3 ON l1.trade_date = l3.trade_date
