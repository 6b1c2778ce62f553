WITH obs AS (
  SELECT o.start_time, c.settlement_point AS sp,
         CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid
  WHERE c.interval_minutes = 15 AND c.market_type = 'RTM' AND c.settlement_point LIKE 'HB_%'
),
step1 AS (
  SELECT sp, start_time, avg(value) AS v FROM obs
  WHERE start_time IS NOT NULL AND value IS NOT NULL GROUP BY sp, start_time
),
step2 AS (SELECT sp, date_trunc('hour', start_time) AS h, avg(v) AS v FROM step1 GROUP BY 1, 2),
grid AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS start_time FROM step2
)
SELECT g.start_time,
       max(s.v) FILTER (WHERE s.sp = 'HB_NORTH') AS north_rt,
       max(s.v) FILTER (WHERE s.sp = 'HB_WEST') AS west_rt,
       max(s.v) FILTER (WHERE s.sp = 'HB_SOUTH') AS south_rt,
       max(s.v) FILTER (WHERE s.sp = 'HB_HOUSTON') AS houston_rt
FROM grid g LEFT JOIN step2 s ON s.h = g.start_time
GROUP BY g.start_time
