WITH numbered AS (
    SELECT partition_id, epoch_us("timestamp") AS arrived,
           row_number() OVER (PARTITION BY partition_id ORDER BY "timestamp") AS i,
           count(*) OVER whole AS message_count,
           max(epoch_us("timestamp")) OVER whole - min(epoch_us("timestamp")) OVER whole AS span
    FROM telemetry_messages
    WINDOW whole AS (PARTITION BY partition_id)
), paced AS (
    SELECT *, (span * load_pct + 100 * message_count - 1) // (100 * message_count) AS service_us
    FROM (SELECT *, unnest([50, 80, 100, 125]) AS load_pct FROM numbered WHERE span > 0)
), waited AS (
    SELECT *, base + i * service_us - arrived AS wait,
           count(*) OVER (PARTITION BY partition_id, load_pct, base) AS stretch
    FROM (
        SELECT *, max(arrived - (i - 1) * service_us)
                      OVER (PARTITION BY partition_id, load_pct ORDER BY i) AS base
        FROM paced
    )
)
SELECT partition_id, load_pct, message_count, service_us, avg(wait) / 1000 AS avg_wait_ms,
       max(wait) / 1000 AS max_wait_ms, (max(wait) + service_us - 1) // service_us AS peak_backlog,
       max(stretch) * service_us / 1000000 AS longest_busy_seconds
FROM waited
GROUP BY partition_id, load_pct, message_count, service_us
