WITH letters AS (
    SELECT failed_key, failed_payload, received_at, count(*) AS attempts,
           regexp_replace(
               regexp_extract(failed_payload, '(?s)\{.*\}'),
               '"(eventId|EVENT_ID)"', '"event_id"', 'g'
           ) AS corrected
    FROM dead_letters
    GROUP BY ALL
), identified AS (
    SELECT * EXCLUDE (corrected), if(json_valid(corrected), corrected, NULL) ->> 'event_id'
               AS event_id
    FROM letters
)
SELECT *,
       CASE
           WHEN attempts >= 3 THEN 'exhausted'
           WHEN event_id IS NULL THEN 'invalid'
           WHEN event_id IN (SELECT event_id FROM telemetry_events) THEN 'already_stored'
           WHEN row_number() OVER turn > 1 THEN 'duplicate'
           ELSE 'replayed'
       END AS status
FROM identified
WINDOW turn AS (
    PARTITION BY event_id, attempts >= 3
    ORDER BY received_at, failed_payload NULLS FIRST, failed_key NULLS FIRST
)
