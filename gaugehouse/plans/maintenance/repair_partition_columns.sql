SELECT year, month, day, hour, date_trunc('hour', event_timestamp) AS hour_start,
       count(*) AS moved_rows
FROM telemetry_events
WHERE year IS DISTINCT FROM year(event_timestamp)
   OR month IS DISTINCT FROM month(event_timestamp)
   OR day IS DISTINCT FROM day(event_timestamp)
   OR hour IS DISTINCT FROM hour(event_timestamp)
GROUP BY ALL
