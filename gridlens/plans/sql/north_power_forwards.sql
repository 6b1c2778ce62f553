-- uses: forward_curve
SELECT 'ICE-NGX' AS curve_source, 'ERCOT' AS market, 'Current' AS lbl, curve_id, trade_date,
       strip, expiration_date, settlement_price, hub, commodity, contract, contract_type,
       exchange, product
FROM forward_curve
WHERE contract IN ('END', 'NED', 'FSP', 'TPO', 'XPC', 'XPD') AND trade_date > DATE '2017-01-01'
