SELECT CASE curve_key WHEN 'qh4ra' THEN 'HB_Houston' WHEN 'zt8wm' THEN 'HB_North'
                      WHEN 'pb2ne' THEN 'HB_South' WHEN 'vk7sd' THEN 'HB_West' END AS curve_key,
       CAST(target_date AS DATE) AS date, CAST(hour(target_date) + 1 AS INTEGER) AS hour,
       avg(CAST(settlement AS DOUBLE)) AS settlement
FROM settlement_feed
WHERE curve_key IN ('qh4ra', 'zt8wm', 'pb2ne', 'vk7sd')
  AND target_date > TIMESTAMP '2021-01-01 00:00:00'
GROUP BY 1, 2, 3
