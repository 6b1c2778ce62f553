-- uses: strategy_features
WITH led AS (
  SELECT *,
    lead(gas_price, 14) OVER w AS lead_gas, lead(hr, 14) OVER w AS lead_hr
  FROM strategy_features
  WINDOW w AS (ORDER BY trade_date ASC NULLS FIRST, north_dart ASC NULLS FIRST,
               spread ASC NULLS FIRST, wind_rt ASC NULLS FIRST, wind_ma15 ASC NULLS FIRST,
               solar_rt ASC NULLS FIRST, solar_ma15 ASC NULLS FIRST, gas_price ASC NULLS FIRST,
               hr ASC NULLS FIRST, total_inter ASC NULLS FIRST)
),
names AS (
  SELECT unnest(['north_dart', 'spread', 'wind_rt', 'wind_ma15', 'solar_rt', 'solar_ma15',
                 'gas_price', 'hr', 'total_inter', 'lead_gas', 'lead_hr']) AS name,
         unnest(range(1, 12)) AS i
),
r AS (
  SELECT [north_dart, spread, wind_rt, wind_ma15, solar_rt, solar_ma15, gas_price, hr,
          total_inter, lead_gas, lead_hr] AS v
  FROM led
),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, r.v[a.i] AS x, r.v[b.i] AS y
  FROM r CROSS JOIN names a CROSS JOIN names b
)
SELECT col_a, col_b,
       CASE WHEN count(x) FILTER (WHERE y IS NOT NULL) >= 2
                 AND min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL)
                 AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL)
            THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS corr,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n
FROM pairs GROUP BY 1, 2
