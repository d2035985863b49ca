SELECT *, count(*) OVER (PARTITION BY table_name, year, month, day, hour) AS partition_files
FROM (
    SELECT file_path, table_name, file_format, record_count,
           file_size_in_bytes / 1048576 AS size_mb, file_partition.*
    FROM data_files
    WHERE deleted_snapshot_id IS NULL
)
