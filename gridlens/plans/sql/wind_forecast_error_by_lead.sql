WITH k(region, f, a) AS (VALUES ('total', 'fw1sy', 'wt4pc'), ('north', 'fw6nr', 'wn5gq'),
                                ('south', 'fw3so', 'ws2hb'), ('west', 'fw9we', 'ww8ke')),
act AS (
  SELECT region, reference_date, avg(CAST(value AS DOUBLE)) AS actual
  FROM renewable_feed JOIN k ON curve_key = a WHERE value IS NOT NULL GROUP BY ALL
),
fc AS (
  SELECT region, reference_date, publish_time, avg(CAST(value AS DOUBLE)) AS forecast
  FROM renewable_feed JOIN k ON curve_key = f WHERE value IS NOT NULL AND publish_time <= reference_date GROUP BY ALL
),
e AS (
  SELECT region, CAST(floor(epoch(reference_date - publish_time) / 3600) AS INTEGER) AS lead_hours, forecast - actual AS error
  FROM fc JOIN act USING (region, reference_date)
)
SELECT region, lead_hours, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM e GROUP BY ALL
