-- uses: forward_curve
SELECT trade_date AS date, CAST(date_trunc('month', trade_date) + INTERVAL 1 MONTH AS DATE) AS strip_date,
       'Current' AS lbl, curve_id, trade_date, strip, expiration_date, settlement_price, hub,
       commodity, contract, contract_type, exchange, product
FROM forward_curve
WHERE contract = 'XPR' AND trade_date > DATE '2017-01-01'
  AND strip = CAST(date_trunc('month', trade_date) + INTERVAL 1 MONTH AS DATE)
