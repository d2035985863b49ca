SELECT received_at::DATE AS received_date, failed_key,
       CASE
           WHEN failed_payload IS NULL THEN 'no_payload'
           WHEN regexp_full_match(failed_payload, '[ \t\r\n]*') THEN 'blank'
           WHEN NOT regexp_matches(failed_payload, '^[ \t\r\n]*\{') THEN 'not_object'
           WHEN NOT json_valid(failed_payload) THEN 'broken_json'
           WHEN (failed_payload ->> 'event_id') IS NULL THEN 'missing_id'
           ELSE 'valid'
       END AS reason,
       count(*) AS letter_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM dead_letters
GROUP BY ALL
