WITH loads AS (
    SELECT partition_id, count(*) AS message_count,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
           count(DISTINCT key) AS key_count
    FROM telemetry_messages
    GROUP BY partition_id
), top_keys AS (
    SELECT partition_id, key, count(*) AS messages
    FROM telemetry_messages
    WHERE key IS NOT NULL
    GROUP BY partition_id, key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY messages DESC, key) = 1
)
SELECT loads.*, decode(key, 'replace') AS top_key,
       coalesce(messages, 0) / message_count AS top_key_share,
       message_count / avg(message_count) OVER () AS load_ratio
FROM loads LEFT JOIN top_keys USING (partition_id)
