SELECT report_date AS date, CASE WHEN isnan(inventory) THEN NULL ELSE inventory END AS inventory
FROM gas_storage
