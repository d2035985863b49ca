WITH judged AS (
    SELECT *, done_at IS NULL OR done_at > timestamp + INTERVAL 30 MINUTE AS is_delayed
    FROM $done_messages
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset)
           - row_number() OVER (PARTITION BY partition_id, is_delayed ORDER BY msg_offset) AS run
    FROM judged
)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS backlog, min(timestamp) AS began_at,
       if(count(done_at) = count(*), max(done_at), NULL) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS recovery_seconds
FROM runs
WHERE is_delayed
GROUP BY partition_id, run
