SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
       lag(timestamp) OVER log AS before_gap_at, timestamp AS after_gap_at
FROM telemetry_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
