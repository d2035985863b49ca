SELECT *
FROM (VALUES
    ('event_id', 1, 'string', NULL, NULL),
    ('app_id', 2, 'string', NULL, NULL),
    ('environment', 3, 'string', NULL, NULL),
    ('timestamp', 4, 'string', NULL, NULL),
    ('model_metadata', 5, 'struct',
     'model_name,provider,prompt_tokens,completion_tokens,latency_ms,is_anomaly_simulated', NULL),
    ('guardrail_flags', 6, 'struct', 'pii_detected,content_policy_violated', NULL),
    ('user_context', 7, 'struct', 'org_unit,region', NULL),
    ('event_timestamp', 8, 'timestamp', NULL, NULL),
    ('ingested_at', 9, 'timestamp', NULL, NULL),
    ('year', 10, 'int', NULL, 1),
    ('month', 11, 'int', NULL, 2),
    ('day', 12, 'int', NULL, 3),
    ('hour', 13, 'int', NULL, 4)
) described(col_name, col_no, data_type, field_names, partition_no)
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM telemetry_events)
    ON COLUMNS(*) INTO NAME col_name VALUE filled_rows
) USING (col_name)
