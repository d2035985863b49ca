WITH calls AS (
    SELECT model_name AS model, latency_ms,
           unnest([0, 125, 250, 500, 1000, 2000, 4000, 8000])::BIGINT AS lower_ms,
           unnest([125, 250, 500, 1000, 2000, 4000, 8000, NULL]) AS upper_ms
    FROM $flattened_events
    WHERE model_name IS NOT NULL AND latency_ms >= 0
)
SELECT model, lower_ms,
       count(*) FILTER (latency_ms >= lower_ms AND coalesce(latency_ms < upper_ms, true))
           AS request_count,
       count(*) FILTER (coalesce(latency_ms < upper_ms, true)) / count(*) AS cumulative_share
FROM calls
GROUP BY model, lower_ms
HAVING count(*) >= 10
