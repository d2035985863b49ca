WITH days AS (
    SELECT model_name AS model, event_timestamp::DATE AS event_date, count(*) AS latency_count,
           list(latency_ms ORDER BY latency_ms)[ceil(0.5 * count(*))::BIGINT] AS p50_latency_ms,
           list(latency_ms ORDER BY latency_ms)[ceil(0.95 * count(*))::BIGINT] AS p95_latency_ms,
           list(latency_ms ORDER BY latency_ms)[ceil(0.99 * count(*))::BIGINT] AS p99_latency_ms
    FROM $flattened_events
    WHERE model_name IS NOT NULL AND event_timestamp IS NOT NULL AND latency_ms IS NOT NULL
    GROUP BY model, event_date
    HAVING count(*) >= 10
)
SELECT today.*, previous.p50_latency_ms AS previous_p50_ms,
       coalesce(today.p50_latency_ms > 1.25 * previous.p50_latency_ms, false) AS regressed
FROM days today
LEFT JOIN days previous
  ON previous.model = today.model AND previous.event_date = today.event_date - 1
