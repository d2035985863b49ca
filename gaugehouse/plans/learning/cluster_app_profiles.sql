-- The points that are clustered.
SELECT app_id, avg(ln(1 + prompt_tokens)) AS log_prompt,
       avg(ln(1 + completion_tokens)) AS log_completion, avg(ln(1 + latency_ms)) AS log_latency
FROM $flattened_events
WHERE app_id IS NOT NULL AND prompt_tokens >= 0 AND completion_tokens >= 0 AND latency_ms >= 0
GROUP BY app_id
HAVING count(*) >= 10
