-- uses: dart_spread
WITH names AS (
  SELECT unnest(['north_rt', 'west_rt', 'south_rt', 'houston_rt', 'north_da', 'west_da',
                 'south_da', 'houston_da', 'north_dart', 'west_dart', 'south_dart',
                 'houston_dart']) AS name,
         unnest(range(1, 13)) AS i
),
r AS (
  SELECT [north_rt, west_rt, south_rt, houston_rt, north_da, west_da, south_da, houston_da,
          north_dart, west_dart, south_dart, houston_dart] AS v
  FROM dart_spread
),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, r.v[a.i] AS x, r.v[b.i] AS y
  FROM r CROSS JOIN names a CROSS JOIN names b
)
SELECT col_a, col_b,
       CASE WHEN count(x) FILTER (WHERE y IS NOT NULL) >= 2
                 AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
                 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS corr,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n
FROM pairs GROUP BY 1, 2
