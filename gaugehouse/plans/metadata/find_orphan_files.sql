SELECT path, size_bytes, modified_at
FROM storage_objects
WHERE contains(path, '/data/')
  AND NOT regexp_matches(path, '/[_.][^/]*\z')
  AND modified_at < TIMESTAMPTZ '2026-01-02 00:00:00+00'
  AND regexp_replace(path, '^s3[an]://', 's3://')
      NOT IN (SELECT regexp_replace(file_path, '^s3[an]://', 's3://') FROM data_files)
