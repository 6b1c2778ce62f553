SELECT CASE curve_key WHEN 'wn5gq' THEN 'HB_North' WHEN 'ws2hb' THEN 'HB_South'
                      WHEN 'ww8ke' THEN 'HB_West' WHEN 'wt4pc' THEN 'Total' END AS curve_key,
       reference_date, publish_time, CAST(value AS DOUBLE) AS value
FROM renewable_feed WHERE curve_key IN ('wn5gq', 'ws2hb', 'ww8ke', 'wt4pc')
