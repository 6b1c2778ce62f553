-- uses: load_forecast_error
WITH z AS (
  SELECT 'north' AS zone, start_time, north_diff AS d FROM load_forecast_error
  UNION ALL SELECT 'south', start_time, south_diff FROM load_forecast_error
  UNION ALL SELECT 'west', start_time, west_diff FROM load_forecast_error
  UNION ALL SELECT 'houston', start_time, houston_diff FROM load_forecast_error
  UNION ALL SELECT 'far_west', start_time, far_west_diff FROM load_forecast_error
  UNION ALL SELECT 'total', start_time, total_diff FROM load_forecast_error
)
SELECT zone, CAST(hour(start_time) + 1 AS INTEGER) AS he, count(*) AS n, avg(d) AS bias,
       avg(abs(d)) AS mae
FROM z WHERE d IS NOT NULL GROUP BY 1, 2
