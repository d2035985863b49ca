-- Every message of the nested feed; event_id is null for a dead letter.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM (
        -- In a value that is not UTF-8, every byte beyond ASCII is taken to be malformed.
        SELECT *, coalesce(
            try(decode(value)),
            decode(regexp_replace(value::VARCHAR, '\\x[89A-F].', '\\xEF\\xBF\\xBD', 'g')::BLOB)
        ) AS text
        FROM telemetry_messages
    )
)
SELECT partition_id, msg_offset, timestamp AS received_at,
       decode(key, 'replace') AS message_key, text AS message_text,
       doc ->> 'event_id' AS event_id,
       doc ->> 'app_id' AS app_id,
       doc ->> 'environment' AS environment,
       doc ->> 'timestamp' AS sent_time,
       doc ->> '/model_metadata/model_name' AS model_name,
       doc ->> '/model_metadata/provider' AS provider,
       TRY_CAST(regexp_extract(doc -> '/model_metadata/prompt_tokens', '^-?\d+\z') AS BIGINT)
           AS prompt_tokens,
       TRY_CAST(regexp_extract(doc -> '/model_metadata/completion_tokens', '^-?\d+\z') AS BIGINT)
           AS completion_tokens,
       TRY_CAST(regexp_extract(doc -> '/model_metadata/latency_ms', '^-?\d+\z') AS BIGINT)
           AS latency_ms,
       CASE (doc -> '/model_metadata/is_anomaly_simulated')::VARCHAR
           WHEN 'true' THEN true WHEN 'false' THEN false END AS is_anomaly_simulated,
       CASE (doc -> '/guardrail_flags/pii_detected')::VARCHAR
           WHEN 'true' THEN true WHEN 'false' THEN false END AS pii_detected,
       CASE (doc -> '/guardrail_flags/content_policy_violated')::VARCHAR
           WHEN 'true' THEN true WHEN 'false' THEN false END AS content_policy_violated,
       doc ->> '/user_context/org_unit' AS org_unit,
       doc ->> '/user_context/region' AS region,
       doc ->> 'model_version' AS model_version,
       TRY_CAST((doc -> 'gpu_utilization_pct')::VARCHAR AS DOUBLE) AS gpu_utilization_pct,
       CASE WHEN event_id IS NOT NULL AND regexp_matches(sent_time, '^\d{4}-\d\d-\d\d')
           THEN TRY_CAST(sent_time AS TIMESTAMPTZ) END AS event_timestamp
FROM documents
