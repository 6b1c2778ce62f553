SELECT o.fcid, o.start_time, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
       c.type, CAST(o.start_time AS DATE) AS date
FROM forecast_obs o JOIN forecast_curves c ON o.fcid = c.fcid
WHERE o.start_time IS NOT NULL
