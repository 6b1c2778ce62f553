WITH r AS (
  SELECT c.settlement_point AS sp, c.market_type AS mt, o.start_time,
         CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS v
  FROM price_obs o JOIN price_curves c ON o.pcid = c.pcid WHERE c.market_type IS NOT NULL
),
a AS (
  SELECT sp, mt, CAST(start_time AS DATE) AS d, avg(v) AS v FROM r
  WHERE start_time IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3
),
g AS (
  SELECT sp, mt, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
  FROM a GROUP BY 1, 2
)
SELECT g.sp AS settlement_point, g.mt AS market_type, g.d AS date, a.v AS value
FROM g LEFT JOIN a ON g.sp = a.sp AND g.mt = a.mt AND g.d = a.d
