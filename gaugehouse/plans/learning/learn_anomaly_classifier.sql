-- The messages that are scored, and their labels.
SELECT partition_id, msg_offset, is_anomaly_simulated AS label
FROM $nested_messages
WHERE event_id IS NOT NULL
