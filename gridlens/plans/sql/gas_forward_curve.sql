-- uses: forward_curve
SELECT 'ICE-NGX' AS curve_source, 'HENRYHUB' AS market, 'Current' AS lbl, curve_id, trade_date,
       strip, expiration_date, settlement_price, hub, commodity, contract, contract_type,
       exchange, product
FROM forward_curve
WHERE trade_date > DATE '2019-01-01' AND product = 'NG LD1 Futures' AND hub = 'Henry'
