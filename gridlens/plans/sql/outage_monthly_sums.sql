-- uses: outage_totals
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(
           date_trunc('month', min(start_time)), date_trunc('month', max(start_time)),
           INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM outage_totals
),
sums AS (
  SELECT last_day(CAST(start_time AS DATE)) AS month_end,
         sum(tot_resource_cap_out) AS r, sum(tot_renew_resource_cap_out) AS w,
         sum(tot_new_equip_resource_cap_out) AS e
  FROM outage_totals GROUP BY 1
)
SELECT m.month_end, coalesce(s.r, 0.0) AS resource_mwh, coalesce(s.w, 0.0) AS renewable_mwh,
       coalesce(s.e, 0.0) AS new_equip_mwh
FROM months m LEFT JOIN sums s ON m.month_end = s.month_end
