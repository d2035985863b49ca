SELECT date_trunc('hour', event_timestamp) AS hour_start, count(*) AS events,
       avg(latency_ms) AS avg_latency_ms
FROM $flattened_events
WHERE event_timestamp >= TIMESTAMPTZ '2025-12-31 22:30:00+00'
GROUP BY ALL
