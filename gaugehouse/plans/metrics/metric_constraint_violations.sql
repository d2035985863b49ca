WITH members AS (
    SELECT *, unnest(['model', 'app']) AS entity_type, unnest([model_name, app_id]) AS entity
    FROM $flattened_events
), wide AS (
    SELECT event_timestamp::DATE AS event_date, entity_type, entity, count(*) AS request_count,
           avg(latency_ms) AS avg_latency_ms,
           sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::DOUBLE AS total_tokens,
           sum(prompt_tokens)::DOUBLE AS prompt_tokens,
           sum(completion_tokens)::DOUBLE AS completion_tokens
    FROM members
    WHERE event_timestamp IS NOT NULL AND entity IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, entity_type, entity, metric, metric_value, request_count
FROM wide UNPIVOT (
    metric_value FOR metric IN (avg_latency_ms, prompt_tokens, completion_tokens, total_tokens)
)
WHERE metric_value < 0
