WITH obs AS (
  SELECT o.start_time, c.settlement_point AS sp,
         CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid
  WHERE c.interval_minutes = 60 AND c.market_type = 'DAM' AND c.settlement_point LIKE 'HB_%'
)
SELECT start_time,
       avg(value) FILTER (WHERE sp = 'HB_NORTH') AS north_da,
       avg(value) FILTER (WHERE sp = 'HB_WEST') AS west_da,
       avg(value) FILTER (WHERE sp = 'HB_SOUTH') AS south_da,
       avg(value) FILTER (WHERE sp = 'HB_HOUSTON') AS houston_da
FROM obs
WHERE start_time IS NOT NULL AND value IS NOT NULL
GROUP BY start_time
