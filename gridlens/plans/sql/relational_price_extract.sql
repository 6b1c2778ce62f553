SELECT o.pcid, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value, o.start_time,
       c.settlement_point, c.interval_minutes
FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid
WHERE c.interval_minutes = 15 AND c.market_type = 'RTM' AND c.settlement_point LIKE 'HB_%'
  AND o.start_time IS NOT NULL
