-- uses: north_power_forwards, gas_forward_curve
SELECT contract, strip, trade_date, count(*) OVER w AS n,
  CASE WHEN min(gas) OVER w < max(gas) OVER w THEN regr_slope(power, gas) OVER w END AS slope,
  CASE WHEN min(gas) OVER w < max(gas) OVER w AND min(power) OVER w < max(power) OVER w THEN corr(power, gas) OVER w END AS correlation
FROM (SELECT contract, strip, trade_date, avg(settlement_price) AS power FROM north_power_forwards
      WHERE contract IN ('FSP', 'TPO', 'XPC', 'XPD') AND NOT isnan(settlement_price) GROUP BY ALL)
JOIN (SELECT strip, trade_date, avg(settlement_price) AS gas FROM gas_forward_curve
      WHERE NOT isnan(settlement_price) GROUP BY ALL) USING (strip, trade_date)
WHERE power IS NOT NULL AND gas IS NOT NULL
WINDOW w AS (PARTITION BY contract, strip ORDER BY trade_date RANGE BETWEEN INTERVAL 59 DAYS PRECEDING AND CURRENT ROW)
