SELECT partition_id, msg_offset, event_id,
       if(is_upgraded, model_version, NULL) AS model_version,
       if(is_upgraded, gpu_utilization_pct, NULL) AS gpu_utilization_pct
FROM (
    SELECT *, received_at >= TIMESTAMPTZ '2026-01-06 12:00:00+00' AS is_upgraded
    FROM $nested_messages
)
WHERE event_id IS NOT NULL
