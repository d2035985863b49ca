WITH names AS (
    SELECT table_name FROM table_snapshots UNION SELECT table_name FROM data_files
), histories AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS snapshots
    FROM $ranked_snapshots
    QUALIFY recency = 1
), contents AS (
    SELECT table_name, count(*) AS files, sum(record_count) AS records,
           sum(file_size_in_bytes) AS bytes, count(DISTINCT [year, month, day, hour]) AS partitions
    FROM (SELECT *, file_partition.* FROM data_files WHERE deleted_snapshot_id IS NULL)
    GROUP BY table_name
)
SELECT table_name, coalesce(snapshots, 0) AS snapshot_count, snapshot_id AS current_snapshot_id,
       committed_at AS last_committed_at, operation AS last_operation,
       coalesce(files, 0) AS live_files, coalesce(records, 0)::BIGINT AS live_records,
       coalesce(bytes, 0) / 1048576 AS size_mb, coalesce(partitions, 0) AS live_partitions,
       (SELECT count(*) FROM dead_letters) AS total_dlq_records
FROM names
LEFT JOIN histories USING (table_name)
LEFT JOIN contents USING (table_name)
