-- uses: north_power_forwards
WITH q AS (SELECT * FROM north_power_forwards WHERE trade_date > DATE '2018-01-01'),
end_dates AS (SELECT DISTINCT trade_date AS d FROM q WHERE contract = 'END'),
weekday_leg AS (
  SELECT e.d AS trade_date, CAST(e.d + INTERVAL (-14) DAY AS DATE) AS second_trade_date,
         q.trade_date AS quote_trade_date, q.strip, q.settlement_price, q.contract,
         CAST(NULL AS VARCHAR) AS day
  FROM end_dates e JOIN q ON q.contract = 'END' AND q.strip = e.d
                         AND q.trade_date = CAST(e.d + INTERVAL (-14) DAY AS DATE)
),
weekend_days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2018-01-01',
         CAST(current_date - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT d FROM end_dates)
),
weekend_leg AS (
  SELECT w.d AS trade_date, CAST(w.d - INTERVAL 4 DAY AS DATE) AS second_trade_date,
         q.trade_date AS quote_trade_date, q.strip, q.settlement_price, q.contract,
         CASE WHEN dayofweek(w.d) = 6 THEN 'Saturday' ELSE 'Sunday' END AS day
  FROM weekend_days w JOIN q ON q.contract = 'NED' AND q.strip = w.d
                             AND q.trade_date = CAST(w.d - INTERVAL 4 DAY AS DATE)
)
SELECT * FROM weekday_leg UNION ALL SELECT * FROM weekend_leg
