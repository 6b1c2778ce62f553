SELECT min(reference_date) AS earliest_date
FROM renewable_feed WHERE curve_key IN ('wn5gq', 'ws2hb', 'ww8ke', 'wt4pc')
