WITH RECURSIVE links AS MATERIALIZED (
    SELECT c.snapshot_id AS child, p.snapshot_id AS parent
    FROM table_snapshots c JOIN table_snapshots p
      ON p.snapshot_id = c.parent_id AND p.table_name = c.table_name
     AND p.committed_at < c.committed_at
), current_history(member) AS (
    SELECT arg_max(snapshot_id, (committed_at, snapshot_id)) FROM table_snapshots GROUP BY table_name
    UNION ALL SELECT parent FROM current_history JOIN links ON child = member
), readings AS MATERIALIZED (
    SELECT table_name, reading, arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id
    FROM (
        SELECT *, 'as_of' AS reading FROM table_snapshots
        WHERE committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00Z'
        UNION ALL
        SELECT *, 'rolled_back' FROM table_snapshots
        WHERE snapshot_id NOT IN (SELECT member FROM current_history)
    )
    GROUP BY ALL
), history(reading, member) AS (
    SELECT reading, snapshot_id FROM readings
    UNION ALL SELECT reading, parent FROM history JOIN links ON child = member
), unseen AS (
    SELECT s.table_name, r.reading, s.snapshot_id AS id
    FROM readings r JOIN table_snapshots s USING (table_name)
    ANTI JOIN history h ON h.reading = r.reading AND h.member = s.snapshot_id
)
SELECT r.table_name, r.reading, r.snapshot_id, file_path, record_count, file_size_in_bytes,
       (sum(record_count) OVER (PARTITION BY r.table_name, r.reading))::BIGINT AS total_records
FROM readings r JOIN data_files f ON f.table_name = r.table_name
LEFT JOIN unseen a ON a.table_name = r.table_name AND a.reading = r.reading AND a.id = added_snapshot_id
LEFT JOIN unseen d ON d.table_name = r.table_name AND d.reading = r.reading AND d.id = deleted_snapshot_id
WHERE a.id IS NULL AND (deleted_snapshot_id IS NULL OR d.id IS NOT NULL)
