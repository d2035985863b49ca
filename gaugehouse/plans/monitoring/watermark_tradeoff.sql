WITH batched AS (
    SELECT app_id, event_timestamp, floor(epoch_us(received_at) / 5000000)::BIGINT AS batch_no,
           event_timestamp > received_at + INTERVAL 5 MINUTE AS is_future
    FROM $nested_messages
    WHERE event_timestamp IS NOT NULL
), compared AS (
    SELECT *, date_trunc('millisecond', max(event_timestamp) OVER earlier) AS newest,
           date_trunc('millisecond', max(event_timestamp) FILTER (NOT is_future) OVER earlier)
               AS newest_plausible
    FROM batched
    WINDOW earlier AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT app_id, allowed_minutes,
       count(*) FILTER (event_timestamp <= newest - to_minutes(allowed_minutes)) AS late_count,
       count(*) FILTER (
           NOT is_future AND event_timestamp <= newest_plausible - to_minutes(allowed_minutes)
       ) AS guarded_late_count,
       count(*) FILTER (is_future) AS future_count, count(*) AS event_count,
       late_count / event_count AS late_share, guarded_late_count / event_count AS guarded_late_share
FROM (SELECT *, unnest([1, 10, 60, 360, 1440, 2880]) AS allowed_minutes FROM compared)
GROUP BY app_id, allowed_minutes
