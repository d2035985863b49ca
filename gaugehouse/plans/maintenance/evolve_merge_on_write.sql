SELECT app_id, model_version, count(*) AS row_count, count(gpu_utilization_pct) AS gpu_readings,
       15 AS column_count
FROM (FROM telemetry_events UNION ALL BY NAME FROM evolved_events)
GROUP BY app_id, model_version
