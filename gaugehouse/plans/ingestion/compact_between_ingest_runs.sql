SELECT date_trunc('hour', event_timestamp) AS hour_start, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_ids
FROM $nested_messages
WHERE event_id IS NOT NULL
GROUP BY ALL
