WITH calls AS (
    SELECT *, date_trunc('hour', event_timestamp) AS hour_start, is_anomaly_simulated AS anomaly
    FROM $flattened_events
    WHERE provider IS NOT NULL AND event_timestamp IS NOT NULL
), troubled AS (
    SELECT provider, hour_start,
           hour_start - to_hours(row_number() OVER (PARTITION BY provider ORDER BY hour_start))
               AS run
    FROM calls
    GROUP BY provider, hour_start
    HAVING count(*) FILTER (anomaly) >= 2 AND 5 * count(*) FILTER (anomaly) >= count(*)
)
SELECT provider, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) FILTER (anomaly) AS anomaly_count,
       count(DISTINCT app_id) FILTER (anomaly) AS app_count,
       max(latency_ms) FILTER (anomaly) AS max_latency_ms, count(*) AS request_count
FROM calls JOIN troubled USING (provider, hour_start)
GROUP BY provider, run
