SELECT count(*) AS total_events, coalesce(round(avg(latency_ms), 2), 0) AS avg_latency_ms,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_events,
       count(*) FILTER (pii_detected) AS pii_events,
       count(*) FILTER (content_policy_violated) AS policy_violations,
       100 * anomaly_events / greatest(total_events, 1) AS anomaly_rate_pct
FROM $flattened_events
