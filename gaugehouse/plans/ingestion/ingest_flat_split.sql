WITH messages AS $flat_messages
SELECT 'stored' AS route, event_id, service_name, latency_ms, event_timestamp AS timestamp
FROM messages
WHERE event_id IS NOT NULL
UNION ALL BY NAME
SELECT 'dead' AS route, message_key AS failed_key, message_text AS failed_payload, received_at
FROM messages
WHERE event_id IS NULL
