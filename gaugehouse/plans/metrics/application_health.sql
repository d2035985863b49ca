SELECT window_name, app_id, count(*) AS request_count,
       coalesce(avg(latency_ms), 0) AS avg_latency_ms,
       coalesce(list_sort(list(latency_ms))[(count(latency_ms) * 95 + 99) // 100], 0)::DOUBLE
           AS p95_latency_ms,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count
FROM $windowed_events
WHERE app_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
