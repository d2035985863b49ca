SELECT partition_id, msg_offset, event_id, event_timestamp,
       (epoch_us(received_at) - epoch_us(event_timestamp)) / 1000 AS delay_ms,
       CASE
           WHEN delay_ms IS NULL THEN 'no_time'
           WHEN delay_ms > 600000 THEN 'late'
           WHEN delay_ms < -300000 THEN 'future'
           ELSE 'on_time'
       END AS timeliness
FROM $nested_messages
WHERE event_id IS NOT NULL
