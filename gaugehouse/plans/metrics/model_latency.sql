SELECT window_name, model_name AS model, count(*) AS request_count,
       coalesce(avg(latency_ms), 0) AS avg_latency_ms,
       coalesce(list_sort(list(latency_ms))[(count(latency_ms) * 50 + 99) // 100], 0)::DOUBLE
           AS p50_latency_ms,
       coalesce(list_sort(list(latency_ms))[(count(latency_ms) * 95 + 99) // 100], 0)::DOUBLE
           AS p95_latency_ms,
       coalesce(list_sort(list(latency_ms))[(count(latency_ms) * 99 + 99) // 100], 0)::DOUBLE
           AS p99_latency_ms,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count
FROM $windowed_events
WHERE model_name IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
