WITH upgraded AS (
    SELECT model_metadata.model_name AS model, model_version, model_metadata.latency_ms,
           if(gpu_utilization_pct BETWEEN 0 AND 100, gpu_utilization_pct, NULL) AS gpu
    FROM evolved_events
), history AS (
    SELECT model_name AS model, avg(latency_ms) AS baseline_latency_ms
    FROM $flattened_events
    GROUP BY model
)
SELECT model, model_version, count(*) AS request_count, avg(latency_ms) AS avg_latency_ms,
       baseline_latency_ms, avg(gpu) AS avg_gpu_pct,
       nullif(corr(gpu, latency_ms), 'NaN'::DOUBLE) AS gpu_latency_corr
FROM upgraded LEFT JOIN history USING (model)
WHERE model IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
