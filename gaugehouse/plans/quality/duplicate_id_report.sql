SELECT event_id, count(*) AS copies,
       count(DISTINCT (
           app_id, environment, timestamp, model_name, provider, prompt_tokens, completion_tokens,
           latency_ms, is_anomaly_simulated, pii_detected, content_policy_violated, org_unit, region
       )) AS variants,
       if(variants = 1, 'retry', 'collision') AS kind,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM $flattened_events
GROUP BY event_id
HAVING count(*) > 1
