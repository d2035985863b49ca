WITH last_day AS (
    FROM $windowed_events WHERE window_name = '24h'
), members AS (
    SELECT 'summary' AS kind, 'all' AS entity, * FROM last_day
    UNION ALL SELECT 'guardrail', 'all', * FROM last_day
    UNION ALL SELECT 'model', model_name, * FROM last_day WHERE model_name IS NOT NULL
    UNION ALL SELECT 'app', app_id, * FROM last_day WHERE app_id IS NOT NULL
), wide AS (
    SELECT kind, entity, count(*) AS events, count(*) FILTER (is_anomaly_simulated) AS anomalies,
           sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::BIGINT AS tokens,
           count(*) FILTER (pii_detected) AS pii,
           count(*) FILTER (content_policy_violated) AS policy
    FROM members
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT DISTINCT subject, scope, entity, metric, metric_value
FROM wide UNPIVOT (metric_value FOR metric IN (events, anomalies, tokens, pii, policy))
JOIN access_grants ON scope = 'telemetry:' || kind || ':read'
WHERE CASE
    WHEN metric IN ('pii', 'policy') THEN kind = 'guardrail'
    WHEN metric = 'tokens' THEN kind = 'model'
    ELSE kind <> 'guardrail'
END
