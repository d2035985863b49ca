SELECT *,
       (sum(received) OVER so_far)::BIGINT AS received_total,
       (sum(processed) OVER so_far)::BIGINT AS processed_total,
       (sum(failed) OVER so_far)::BIGINT AS failed_total
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
           count(event_id) AS processed, count(*) - count(event_id) AS failed,
           count(event_id) - count(event_timestamp) AS no_event_time
    FROM $nested_messages
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY hour_start)
