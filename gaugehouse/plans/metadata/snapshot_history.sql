SELECT table_name, recency::INT AS recency, snapshot_id, committed_at, operation,
       TRY_CAST(regexp_extract(summary['added-data-files'], '^ *([+-]?\d+) *\z', 1) AS BIGINT)
           AS added_files,
       TRY_CAST(regexp_extract(summary['total-records'], '^ *([+-]?\d+) *\z', 1) AS BIGINT)
           AS total_records
FROM $ranked_snapshots
WHERE recency <= 20
