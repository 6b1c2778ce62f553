-- uses: dart_spread
WITH s AS (
  SELECT start_time, north_dart,
         CASE WHEN north_dart > 0 THEN 'positive' WHEN north_dart < 0 THEN 'negative' END AS sign
  FROM dart_spread
),
l AS (SELECT *, lag(sign) OVER (ORDER BY start_time) AS prev FROM s),
f AS (
  SELECT *, sum(CASE WHEN sign IS NOT NULL AND (prev IS NULL OR prev <> sign) THEN 1 ELSE 0 END)
              OVER (ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS run_id
  FROM l
)
SELECT min(start_time) AS run_start, max(start_time) AS run_end, sign, count(*) AS hours,
       sum(north_dart) AS total_dart
FROM f WHERE sign IS NOT NULL GROUP BY run_id, sign
