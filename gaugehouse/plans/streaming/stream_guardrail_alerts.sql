SELECT app_id, date_trunc('hour', event_timestamp) - to_hours(hours_back) AS window_start,
       count(*) AS request_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count,
       count(*) FILTER (pii_detected OR content_policy_violated) / count(*) AS flagged_rate,
       request_count >= 10 AND flagged_rate >= 0.1 AS alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM $nested_messages)
WHERE app_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY app_id, window_start
