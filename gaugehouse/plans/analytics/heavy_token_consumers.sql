SELECT app_id, model_name AS model,
       sum(greatest(prompt_tokens, 0) + greatest(completion_tokens, 0))::BIGINT AS estimated_tokens,
       (sum(estimated_tokens) OVER ())::BIGINT AS all_tokens
FROM $flattened_events
WHERE app_id IS NOT NULL AND model_name IS NOT NULL
GROUP BY app_id, model_name
QUALIFY all_tokens > 0 AND 200 * estimated_tokens >= all_tokens
