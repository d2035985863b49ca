WITH checks AS (
    SELECT TIMESTAMPTZ '2026-01-05 00:00:00+00' + to_hours(n) AS checked_at FROM range(1, 73) t(n)
), ends AS (
    SELECT partition_id, checked_at, max(msg_offset) + 1 AS log_end_offset
    FROM telemetry_messages JOIN checks ON timestamp <= checked_at
    GROUP BY ALL
), positions AS (
    SELECT *,
           coalesce(
               (SELECT max(end_offset) FROM consumer_progress p
                WHERE p.partition_id = e.partition_id AND p.committed_at <= e.checked_at),
               (SELECT min(msg_offset) FROM telemetry_messages m
                WHERE m.partition_id = e.partition_id)
           ) AS committed_offset
    FROM ends e
)
SELECT *, greatest(log_end_offset - committed_offset, 0) AS offset_lag
FROM positions
