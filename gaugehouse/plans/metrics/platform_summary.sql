SELECT window_name, count(*) AS total_events, coalesce(avg(latency_ms), 0) AS avg_latency_ms,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count
FROM $windowed_events
GROUP BY window_name
HAVING count(*) >= 10
