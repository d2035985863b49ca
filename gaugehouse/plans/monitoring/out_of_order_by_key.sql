SELECT message_key, count(*) AS message_count, count(*) FILTER (behind > 0) AS out_of_order,
       greatest(max(behind), 0) / 1000 AS max_behind_ms
FROM (
    SELECT message_key,
           max(epoch_us(event_timestamp)) OVER (
               PARTITION BY message_key, partition_id ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(event_timestamp) AS behind
    FROM $nested_messages
    WHERE message_key IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY message_key
