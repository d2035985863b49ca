SELECT partition_id, count(event_id) AS stored_count, count(*) - count(event_id) AS dead_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM $nested_messages
WHERE received_at >= TIMESTAMPTZ '2026-01-06 00:00:00+00'
GROUP BY partition_id
