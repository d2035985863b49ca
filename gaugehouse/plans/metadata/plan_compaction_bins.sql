-- Which files are packed. Many packings are right, so bin_no is not stated.
FROM (
    SELECT file_path, table_name, file_partition.*, file_size_in_bytes
    FROM data_files
    WHERE deleted_snapshot_id IS NULL AND file_size_in_bytes < 134217728
)
QUALIFY count(*) OVER (PARTITION BY table_name, year, month, day, hour) >= 5
