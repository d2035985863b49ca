SELECT partition_id, msg_offset, message_key AS failed_key, message_text AS failed_payload,
       received_at
FROM $nested_messages
WHERE event_id IS NULL
