WITH RECURSIVE survivors AS (
    SELECT model_name AS model, latency_ms, 0 AS step
    FROM $flattened_events
    WHERE model_name IS NOT NULL AND latency_ms >= 0
    UNION ALL
    -- In whole numbers: (n * x - sum)^2 <= 9 * (n * sum of squares - sum^2).
    SELECT model, latency_ms, step + 1
    FROM (
        SELECT *, (count(*) OVER same)::HUGEINT AS n, sum(latency_ms) OVER same AS total,
               sum(latency_ms::HUGEINT * latency_ms) OVER same AS squares
        FROM survivors
        WINDOW same AS (PARTITION BY model)
    )
    WHERE step < 20
      AND (n * latency_ms - total) * (n * latency_ms - total) <= 9 * (n * squares - total * total)
), steps AS (
    SELECT model, step, count(*) AS kept, avg(latency_ms) AS mean, stddev_pop(latency_ms) AS spread,
           max(latency_ms) AS greatest
    FROM survivors
    GROUP BY model, step
)
SELECT model, max(kept) AS latency_count, (count(DISTINCT kept) - 1)::INT AS rounds,
       min(kept) AS kept_count, max_by(mean, step) AS mean_ms, max_by(spread, step) AS stddev_ms,
       min(greatest) AS max_kept_ms
FROM steps
GROUP BY model
HAVING max(kept) >= 10
