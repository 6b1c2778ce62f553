SELECT curve_key, target_date, CAST(settlement AS DOUBLE) AS settlement FROM settlement_feed
