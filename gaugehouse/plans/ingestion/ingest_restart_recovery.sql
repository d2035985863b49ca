SELECT partition_id, msg_offset, if(event_id IS NULL, 'dead', 'stored') AS route, event_id,
       if(received_at < TIMESTAMPTZ '2026-01-06 12:00:00+00', 1, 2) AS run_no
FROM $nested_messages
