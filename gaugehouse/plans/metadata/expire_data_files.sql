WITH horizons AS (
    SELECT table_name, min(committed_at) AS horizon
    FROM $ranked_snapshots
    WHERE recency <= 5 OR committed_at >= TIMESTAMPTZ '2025-12-29 00:00:00+00'
    GROUP BY table_name
)
SELECT file_path, f.table_name, s.committed_at AS dropped_at, record_count, file_size_in_bytes
FROM data_files f
JOIN table_snapshots s ON s.snapshot_id = f.deleted_snapshot_id AND s.table_name = f.table_name
JOIN horizons h ON h.table_name = f.table_name
WHERE s.committed_at <= h.horizon
