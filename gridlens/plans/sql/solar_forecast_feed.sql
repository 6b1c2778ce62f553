SELECT curve_key, reference_date, publish_time, CAST(value AS DOUBLE) AS value
FROM renewable_feed WHERE curve_key IN ('fs2sy', 'fs5we', 'fs8fw')
