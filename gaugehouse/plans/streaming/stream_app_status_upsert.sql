SELECT app_id,
       count(*) OVER app AS request_count,
       (sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) OVER app)::BIGINT
           AS total_tokens,
       count(*) FILTER (is_anomaly_simulated) OVER app AS anomaly_count,
       event_id AS last_event_id, event_timestamp AS last_event_at, model_name AS last_model
FROM $nested_messages
WHERE event_id IS NOT NULL AND app_id IS NOT NULL
WINDOW app AS (PARTITION BY app_id)
QUALIFY row_number() OVER (
    app ORDER BY event_timestamp DESC NULLS LAST, partition_id DESC, msg_offset DESC
) = 1
