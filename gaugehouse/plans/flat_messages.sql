-- Every message of the flat feed; event_id is null for a dead letter.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM (
        -- In a value that is not UTF-8, every byte beyond ASCII is taken to be malformed.
        SELECT *, coalesce(
            try(decode(value)),
            decode(regexp_replace(value::VARCHAR, '\\x[89A-F].', '\\xEF\\xBF\\xBD', 'g')::BLOB)
        ) AS text
        FROM service_messages
    )
)
SELECT partition_id, msg_offset, timestamp AS received_at,
       decode(key, 'replace') AS message_key, text AS message_text,
       doc ->> 'event_id' AS event_id,
       doc ->> 'service_name' AS service_name,
       TRY_CAST((doc -> 'latency_ms')::VARCHAR AS DOUBLE) AS latency_ms,
       CASE
           WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
               THEN to_timestamp(TRY_CAST(doc ->> 'timestamp' AS BIGINT))
           WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-\d\d-\d\d')
               THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ)
       END AS event_timestamp
FROM documents
