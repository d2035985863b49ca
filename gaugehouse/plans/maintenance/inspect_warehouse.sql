WITH written AS (
    SELECT 1 AS first_report, if(event_id IS NULL, 'dead_letters', 'events') AS output_name,
           event_id IS NULL AS is_dead, event_timestamp AS happened_at
    FROM $nested_messages
    UNION ALL
    SELECT 2, if(event_id IS NULL, 'flat_dead_letters', 'flat_events'), event_id IS NULL,
           event_timestamp
    FROM $flat_messages
), outputs AS (
    SELECT unnest([1, 2]) AS report_no, output_name
    FROM (SELECT unnest(['events', 'dead_letters', 'flat_events', 'flat_dead_letters']) AS output_name)
)
SELECT report_no, o.output_name, report_no = 2 OR o.output_name NOT LIKE 'flat%' AS present,
       count(first_report) AS record_count,
       count(DISTINCT [date_trunc('hour', happened_at)]) FILTER (NOT is_dead) AS partition_count,
       (sum(count(*) FILTER (is_dead)) OVER (PARTITION BY report_no))::BIGINT AS total_dlq_records
FROM outputs o
LEFT JOIN written w ON w.output_name = o.output_name AND first_report <= report_no
GROUP BY report_no, o.output_name
