-- uses: outage_totals
SELECT settlement_point, spike_start, spike_end, peak_price, count(capacity) AS outage_hours,
       avg(capacity) AS mean_outage, max(capacity) AS max_outage
FROM (
  SELECT settlement_point, min(start_time) AS spike_start, max(start_time) + INTERVAL 15 MINUTE AS spike_end, max(price) AS peak_price
  FROM (SELECT *, sum(CASE WHEN price >= 1000 AND last_price >= 1000 AND start_time - last_time <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY settlement_point ORDER BY start_time) AS run
        FROM (SELECT *, lag(price) OVER s AS last_price, lag(start_time) OVER s AS last_time
              FROM (SELECT settlement_point, start_time, avg(value) AS price FROM price_obs JOIN price_curves USING (pcid)
                    WHERE interval_minutes = 15 AND market_type = 'RTM' AND start_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
                    GROUP BY ALL)
              WINDOW s AS (PARTITION BY settlement_point ORDER BY start_time)))
  WHERE price >= 1000 GROUP BY settlement_point, run
) LEFT JOIN (SELECT start_time, avg(tot_resource_cap_out) AS capacity FROM outage_totals GROUP BY start_time)
  ON start_time < spike_end AND start_time + INTERVAL 1 HOUR > spike_start
GROUP BY settlement_point, spike_start, spike_end, peak_price
