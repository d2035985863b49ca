SELECT partition_id, msg_offset, event_id,
       CASE
           WHEN stored.copies IS NOT NULL THEN 'already_stored'
           WHEN row_number() OVER arrival = 1 THEN 'inserted'
           ELSE 'duplicate'
       END AS outcome,
       coalesce(stored.copies, 1) AS rows_in_table
FROM $nested_messages
LEFT JOIN (SELECT event_id, count(*) AS copies FROM telemetry_events GROUP BY ALL) stored
    USING (event_id)
WHERE event_id IS NOT NULL
WINDOW arrival AS (PARTITION BY event_id ORDER BY received_at, partition_id, msg_offset)
