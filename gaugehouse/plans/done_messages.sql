-- Every message with the time of the earliest commit that covers it.
SELECT m.partition_id, m.msg_offset, m.timestamp, min(p.committed_at) AS done_at
FROM telemetry_messages m
LEFT JOIN consumer_progress p
  ON p.partition_id = m.partition_id
 AND p.start_offset <= m.msg_offset AND m.msg_offset < p.end_offset
GROUP BY ALL
