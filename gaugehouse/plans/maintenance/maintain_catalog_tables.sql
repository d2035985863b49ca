SELECT output_name, date_trunc('hour', happened_at) AS hour_start,
       count(*) AS rows_before, count(*) AS rows_after
FROM (
    SELECT 'events' AS output_name, event_timestamp AS happened_at
    FROM $nested_messages WHERE event_id IS NOT NULL
    UNION ALL
    SELECT if(event_id IS NULL, 'flat_dead_letters', 'flat_events'),
           if(event_id IS NULL, NULL, event_timestamp)
    FROM $flat_messages
)
GROUP BY ALL
