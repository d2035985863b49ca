SELECT *, prompt_tokens + completion_tokens AS total_tokens
FROM (
    SELECT window_name, model_name AS model, count(*) AS request_count,
           coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens
    FROM $windowed_events
    WHERE model_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
