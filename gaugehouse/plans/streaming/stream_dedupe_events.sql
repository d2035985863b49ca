SELECT event_id, partition_id, msg_offset, app_id, event_timestamp
FROM $nested_messages
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, partition_id, msg_offset) = 1
