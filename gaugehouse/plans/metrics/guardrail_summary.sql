SELECT window_name, count(*) AS total_events,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count,
       pii_detection_count / total_events AS pii_detection_rate,
       policy_violation_count / total_events AS policy_violation_rate
FROM $windowed_events
GROUP BY window_name
HAVING count(*) >= 10
