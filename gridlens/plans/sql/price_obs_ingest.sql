SELECT o.pcid, o.start_time, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
       c.settlement_point, c.market_type, c.interval_minutes, CAST(o.start_time AS DATE) AS date
FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid
WHERE o.start_time IS NOT NULL
