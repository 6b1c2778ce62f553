-- uses: real_time_hub_prices
WITH s AS (
  SELECT 'north' AS hub, start_time, north_rt AS price FROM real_time_hub_prices
  UNION ALL SELECT 'west', start_time, west_rt FROM real_time_hub_prices
  UNION ALL SELECT 'south', start_time, south_rt FROM real_time_hub_prices
  UNION ALL SELECT 'houston', start_time, houston_rt FROM real_time_hub_prices
)
SELECT hub, last_day(CAST(start_time AS DATE)) AS month_end, count(*) AS hours,
       count(*) FILTER (WHERE price < 0) AS negative_hours,
       count(*) FILTER (WHERE price >= 1000) AS spike_hours,
       min(price) AS min_price, max(price) AS max_price
FROM s WHERE price IS NOT NULL GROUP BY 1, 2
