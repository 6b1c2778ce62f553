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
wk AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 6 DAY AS DATE) AS week_end,
         avg(north_dart) AS north_dart, avg(spread) AS spread, avg(wind_rt) AS wind_rt,
         avg(wind_ma15) AS wind_ma15, avg(solar_rt) AS solar_rt, avg(solar_ma15) AS solar_ma15,
         avg(gas_price) AS gas_price, avg(hr) AS hr, avg(total_inter) AS total_inter,
         avg(lead_gas) AS lead_gas, avg(lead_hr) AS lead_hr
  FROM led GROUP BY 1
),
kept AS (SELECT * FROM wk WHERE COLUMNS(*) IS NOT NULL AND week_end > DATE '2019-12-01')
SELECT *, sum(spread) OVER (ORDER BY week_end ROWS UNBOUNDED PRECEDING) AS cum_spread FROM kept
