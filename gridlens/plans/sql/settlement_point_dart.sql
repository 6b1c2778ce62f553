WITH obs AS (
  SELECT o.start_time, c.settlement_point AS sp, c.market_type, c.interval_minutes,
         CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid
),
da AS (
  SELECT sp, start_time, avg(value) AS da FROM obs
  WHERE market_type = 'DAM' AND interval_minutes = 60 AND start_time IS NOT NULL
    AND value IS NOT NULL
  GROUP BY 1, 2
),
rt1 AS (
  SELECT sp, start_time, avg(value) AS v FROM obs
  WHERE market_type = 'RTM' AND interval_minutes = 15 AND start_time IS NOT NULL
    AND value IS NOT NULL
  GROUP BY 1, 2
),
rt AS (SELECT sp, date_trunc('hour', start_time) AS start_time, avg(v) AS rt FROM rt1 GROUP BY 1, 2)
SELECT da.sp AS settlement_point, da.start_time, da.da, rt.rt, da.da - rt.rt AS dart
FROM da JOIN rt ON da.sp = rt.sp AND da.start_time = rt.start_time
