SELECT nullif(app_id, '') AS message_key,
       * EXCLUDE (event_timestamp, ingested_at, year, month, day, hour)
FROM $flattened_events
