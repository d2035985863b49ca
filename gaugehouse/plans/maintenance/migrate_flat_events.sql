SELECT partition_id, msg_offset, event_id, service_name AS app_id,
       TRY_CAST(round(latency_ms) AS BIGINT) AS latency_ms, event_timestamp
FROM $flat_messages f
ANTI JOIN $nested_messages n USING (event_id)
WHERE event_id IS NOT NULL
