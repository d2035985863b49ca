WITH ends AS (
    SELECT TIMESTAMPTZ '2025-12-29 00:00:00+00' + to_hours(n) AS window_end FROM range(1, 169) t(n)
)
SELECT app_id, window_end, count(*) AS request_count,
       coalesce(avg(latency_ms), 0) AS avg_latency_ms, count(DISTINCT model_name) AS model_count,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count
FROM $flattened_events
JOIN ends ON event_timestamp >= window_end - INTERVAL 24 HOUR AND event_timestamp < window_end
WHERE app_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
