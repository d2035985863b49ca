SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS message_count,
       count(*) - count(wait) AS pending_count, avg(wait) AS avg_wait_ms,
       list(wait ORDER BY wait)[ceil(0.95 * count(wait))::BIGINT] AS p95_wait_ms,
       max(wait) AS max_wait_ms
FROM (SELECT *, (epoch_us(done_at) - epoch_us(timestamp)) / 1000 AS wait FROM $done_messages)
GROUP BY hour_start
