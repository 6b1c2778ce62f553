-- uses: hub_hourly_settlement, real_time_hub_prices
WITH f AS (
  SELECT upper(curve_key) AS hub, CAST(date AS TIMESTAMP) + to_hours(hour - 1) AS start_time, settlement AS feed_price
  FROM hub_hourly_settlement WHERE settlement IS NOT NULL
),
w AS (
  SELECT 'HB_NORTH' AS hub, start_time, north_rt AS rt_price FROM real_time_hub_prices
  UNION ALL SELECT 'HB_WEST', start_time, west_rt FROM real_time_hub_prices
  UNION ALL SELECT 'HB_SOUTH', start_time, south_rt FROM real_time_hub_prices
  UNION ALL SELECT 'HB_HOUSTON', start_time, houston_rt FROM real_time_hub_prices
)
SELECT hub, start_time, feed_price, rt_price, feed_price - rt_price AS difference,
       CASE WHEN rt_price IS NULL THEN 'feed only' WHEN feed_price IS NULL THEN 'warehouse only' ELSE 'both' END AS status
FROM f FULL JOIN (SELECT * FROM w WHERE rt_price IS NOT NULL) w USING (hub, start_time)
WHERE start_time >= TIMESTAMP '2021-01-01'
