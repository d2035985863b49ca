SELECT ingested_at AS committed_at, row_number() OVER so_far AS commit_no,
       count(*) AS added_records, count(DISTINCT [year, month, day, hour]) AS partitions_touched,
       (sum(count(*)) OVER so_far)::BIGINT AS total_records
FROM telemetry_events
GROUP BY ingested_at
WINDOW so_far AS (ORDER BY ingested_at)
