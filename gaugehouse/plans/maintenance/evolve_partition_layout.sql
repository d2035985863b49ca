SELECT event_timestamp::DATE AS event_date, provider, count(*) AS row_count,
       count(DISTINCT [year, month, day, hour]) AS old_partitions
FROM $flattened_events
GROUP BY ALL
