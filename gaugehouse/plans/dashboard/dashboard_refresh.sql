WITH calls AS $flattened_events, bars AS (
    SELECT 'events_by_model' AS panel, model_name AS label, count(*) AS events
    FROM calls GROUP BY label
    UNION ALL BY NAME
    SELECT 'events_by_provider' AS panel, provider AS label, count(*) AS events
    FROM calls GROUP BY label
    UNION ALL BY NAME
    SELECT 'events_by_app' AS panel, app_id AS label, count(*) AS events
    FROM calls GROUP BY label
    UNION ALL BY NAME
    -- Rounded in whole numbers, so that a half is recognised as one.
    SELECT 'latency_by_model' AS panel, model_name AS label,
           sign(sum(latency_ms))
           * ((200 * abs(sum(latency_ms)) + count(latency_ms)) // (2 * count(latency_ms))) / 100
               AS avg_latency_ms
    FROM calls GROUP BY label
    UNION ALL BY NAME
    SELECT 'tokens_by_model' AS panel, model_name AS label,
           sum(prompt_tokens)::BIGINT AS prompt_tokens,
           sum(completion_tokens)::BIGINT AS completion_tokens
    FROM calls GROUP BY label
)
SELECT panel,
       row_number() OVER (
           PARTITION BY panel
           ORDER BY coalesce(events, avg_latency_ms, prompt_tokens) DESC NULLS LAST,
                    label NULLS LAST
       )::INT AS row_no,
       label, events, avg_latency_ms, prompt_tokens, completion_tokens
FROM bars
