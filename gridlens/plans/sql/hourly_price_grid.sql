WITH clean AS (
  SELECT pcid, start_time, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM price_obs
),
h AS (
  SELECT pcid, date_trunc('hour', start_time) AS hour_start, avg(v) AS value FROM clean
  WHERE start_time IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT pcid, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM h GROUP BY pcid
)
SELECT g.pcid, g.hour_start, h.value
FROM g LEFT JOIN h ON g.pcid = h.pcid AND g.hour_start = h.hour_start
