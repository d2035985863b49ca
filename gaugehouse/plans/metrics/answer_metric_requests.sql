WITH admitted AS (
    SELECT request_id, requested_at,
           regexp_extract(path, '^/v1/(\w+)', 1) AS area,
           regexp_extract(path, '\w+\z') AS report,
           if(area IN ('models', 'apps'), area || '/' || split_part(path, '/', 4), '') AS entity,
           CASE window_name WHEN '6h' THEN 6 WHEN '24h' THEN 24 WHEN '7d' THEN 168 ELSE 1 END
               AS hours
    FROM $judged_requests
    WHERE status = 200 AND required_scope IS NOT NULL
), events AS (
    SELECT *, unnest(['', 'models/' || model_name, 'apps/' || app_id]) AS entity
    FROM $flattened_events
), seen AS (
    SELECT request_id, area, report, count(e.ingested_at) AS n,
           coalesce(avg(latency_ms), 0) AS latency,
           count(*) FILTER (is_anomaly_simulated) AS anomalies,
           count(*) FILTER (pii_detected) AS pii,
           count(*) FILTER (content_policy_violated) AS policy,
           sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::BIGINT AS tokens
    FROM admitted r
    LEFT JOIN events e
      ON e.entity = r.entity
     AND epoch_us(e.ingested_at) <= epoch_us(r.requested_at)
     AND epoch_us(e.event_timestamp) >= epoch_us(r.requested_at) - r.hours * 3600000000
    GROUP BY ALL
)
SELECT request_id, if(n >= 10, 200, 403) AS status, if(n >= 10, n, NULL) AS request_count,
       if(n >= 10 AND area <> 'guardrails' AND report <> 'usage', latency, NULL) AS avg_latency_ms,
       if(n >= 10 AND area <> 'guardrails' AND report <> 'usage', anomalies, NULL) AS anomaly_count,
       if(n >= 10 AND area <> 'models', pii, NULL) AS pii_detection_count,
       if(n >= 10 AND area <> 'models', policy, NULL) AS policy_violation_count,
       if(n >= 10 AND report = 'usage', tokens, NULL) AS total_tokens
FROM seen
