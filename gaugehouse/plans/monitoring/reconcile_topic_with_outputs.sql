WITH copies AS (
    SELECT partition_id, msg_offset, count(*) FILTER (is_event) AS as_event,
           count(*) FILTER (NOT is_event) AS as_letter
    FROM (
        SELECT partition_id, msg_offset, true AS is_event FROM traced_events
        UNION ALL SELECT partition_id, msg_offset, false FROM traced_dead_letters
    )
    WHERE partition_id IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT partition_id, msg_offset, event_id,
           if(event_id IS NULL, 'dead', 'stored') AS expected_route,
           msg_offset < (
               SELECT max(end_offset) FROM consumer_progress p
               WHERE p.partition_id = m.partition_id AND committed_at IS NOT NULL
           ) AS is_due
    FROM $nested_messages m
)
SELECT partition_id, msg_offset,
       CASE WHEN expected_route IS NULL THEN 'not_in_topic'
            WHEN as_event + as_letter > 1 THEN 'duplicated'
            WHEN if(expected_route = 'stored', as_letter, as_event) = 1 THEN 'misrouted'
            WHEN as_event IS NULL AND is_due THEN 'lost' END AS problem,
       expected_route, event_id,
       coalesce(as_event, 0) AS stored_copies, coalesce(as_letter, 0) AS dead_copies
FROM expected FULL JOIN copies USING (partition_id, msg_offset)
WHERE problem IS NOT NULL
