WITH v AS (
  SELECT pcid, interval_minutes AS m, value, time_bucket(to_minutes(interval_minutes), start_time, TIMESTAMP '2000-01-01') AS slot
  FROM price_obs JOIN price_curves USING (pcid)
  WHERE interval_minutes IN (15, 60) AND start_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
span AS (SELECT pcid, m, min(slot) AS a, max(slot) AS b FROM v GROUP BY ALL),
every AS (
  SELECT pcid, last_day(s) AS month_end, count(*) AS expected
  FROM (SELECT pcid, unnest(generate_series(a, b, to_minutes(m))) AS s FROM span) GROUP BY ALL
),
seen AS (
  SELECT pcid, last_day(slot) AS month_end, count(*) AS present, count(*) FILTER (n > 1) AS revised
  FROM (SELECT pcid, slot, count(DISTINCT value) AS n FROM v GROUP BY ALL) GROUP BY ALL
)
SELECT pcid, month_end, expected, coalesce(present, 0) AS present, expected - coalesce(present, 0) AS missing,
       coalesce(revised, 0) AS revised
FROM every LEFT JOIN seen USING (pcid, month_end)
