WITH curves AS (
  SELECT f.curve_id, f.strip, f.expiration_date, h.name AS hub, c.name AS commodity,
         k.name AS contract, t.name AS contract_type, e.name AS exchange, p.name AS product
  FROM forwards f
  LEFT JOIN forward_codes h ON h.kind = 'hub' AND h.code_id = f.hub_id
  LEFT JOIN forward_codes c ON c.kind = 'commodity' AND c.code_id = f.commodity_id
  LEFT JOIN forward_codes k ON k.kind = 'contract' AND k.code_id = f.contract_id
  LEFT JOIN forward_codes t ON t.kind = 'contract_type' AND t.code_id = f.contract_type_id
  LEFT JOIN forward_codes e ON e.kind = 'exchange' AND e.code_id = f.exchange_id
  LEFT JOIN forward_codes p ON p.kind = 'product' AND p.code_id = f.product_id
)
SELECT fp.curve_id, fp.trade_date, fp.settlement_price, cu.strip, cu.expiration_date, cu.hub,
       cu.commodity, cu.contract, cu.contract_type, cu.exchange, cu.product
FROM forward_prices fp
LEFT JOIN curves cu ON fp.curve_id = cu.curve_id
LEFT JOIN imports i ON i.commodity = cu.commodity AND i.contract = cu.contract
                   AND i.exchange = cu.exchange
