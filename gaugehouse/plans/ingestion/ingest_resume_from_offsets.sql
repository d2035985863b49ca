SELECT partition_id, msg_offset, if(event_id IS NULL, 'dead', 'stored') AS route, event_id,
       event_timestamp
FROM $nested_messages m
WHERE NOT EXISTS (
    FROM consumer_progress p
    WHERE p.partition_id = m.partition_id
      AND p.committed_at IS NOT NULL
      AND p.end_offset > m.msg_offset
)
