WITH commits AS (
    SELECT table_name, snapshot_id, timezone('UTC', committed_at)::DATE AS commit_date
    FROM table_snapshots
), lives AS (
    SELECT f.*, coalesce(a.commit_date, DATE '-infinity') AS added_on,
           if(deleted_snapshot_id IS NULL, DATE 'infinity', greatest(d.commit_date, added_on))
               AS dropped_on
    FROM data_files f
    LEFT JOIN commits a ON a.table_name = f.table_name AND a.snapshot_id = added_snapshot_id
    LEFT JOIN commits d ON d.table_name = f.table_name AND d.snapshot_id = deleted_snapshot_id
), seen AS (
    SELECT *, (added_on <= commit_date)::INT - (dropped_on <= commit_date)::INT AS is_live
    FROM (SELECT DISTINCT table_name, commit_date FROM commits) JOIN lives USING (table_name)
)
SELECT table_name, commit_date,
       count(*) FILTER (added_on = commit_date) AS added_files,
       count(*) FILTER (dropped_on = commit_date) AS dropped_files,
       sum(is_live)::BIGINT AS live_files,
       sum(is_live * record_count)::BIGINT AS live_records,
       sum(is_live * file_size_in_bytes) / 1048576 AS size_mb
FROM seen
GROUP BY table_name, commit_date
HAVING added_files + dropped_files > 0
