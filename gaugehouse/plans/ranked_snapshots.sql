-- Every snapshot with its place in its table's history, newest first.
SELECT *,
       row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC)
           AS recency
FROM table_snapshots
