WITH on_time AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS window_start
    FROM $nested_messages
    WHERE event_timestamp
          BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 5 MINUTE
)
SELECT window_start, model_name AS model, count(*) AS request_count,
       avg(latency_ms) AS avg_latency_ms, count(*) FILTER (is_anomaly_simulated) AS anomaly_count
FROM on_time
WHERE window_start + INTERVAL 15 MINUTE
      <= (SELECT max(event_timestamp) FROM on_time) - INTERVAL 20 MINUTE
GROUP BY ALL
