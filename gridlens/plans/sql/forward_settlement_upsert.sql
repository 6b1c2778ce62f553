SELECT l.*, f.strip, f.expiration_date FROM (
  SELECT curve_id, trade_date, settlement_price, file_no, line_no FROM settlement_files
  WHERE settlement_price IS NOT NULL AND NOT isnan(settlement_price)
  QUALIFY row_number() OVER (PARTITION BY curve_id, trade_date ORDER BY file_no DESC, line_no DESC) = 1
) l LEFT JOIN forwards f ON l.curve_id = f.curve_id
