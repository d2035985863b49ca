SELECT snapshot_id, table_name, committed_at, recency,
       recency > 5 AND committed_at < TIMESTAMPTZ '2025-12-29 00:00:00+00' AS expired
FROM $ranked_snapshots
