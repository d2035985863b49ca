-- The exact columns; the percentiles are estimates.
SELECT provider, count(*) AS latency_count, min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM $flattened_events
WHERE provider IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY provider
HAVING count(*) >= 10
