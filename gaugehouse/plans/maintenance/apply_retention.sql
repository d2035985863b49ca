SELECT age_time::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (age_time >= TIMESTAMPTZ '2025-12-29 00:00:00+00') AS rows_after,
       rows_before - rows_after AS rows_removed
FROM (SELECT coalesce(event_timestamp, ingested_at) AS age_time FROM telemetry_events)
GROUP BY event_date
