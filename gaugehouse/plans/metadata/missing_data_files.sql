SELECT file_path, table_name, if(count(path) = 0, 'missing', 'wrong_size') AS problem,
       record_count, file_size_in_bytes, max(size_bytes) AS found_bytes
FROM data_files
LEFT JOIN storage_objects
  ON regexp_replace(path, '^s3[an]://', 's3://') = regexp_replace(file_path, '^s3[an]://', 's3://')
WHERE deleted_snapshot_id IS NULL
GROUP BY ALL
HAVING count(*) FILTER (size_bytes = file_size_in_bytes) = 0
