WITH asked AS (
    SELECT subject, required_scope AS scope, status, count(*) AS request_count,
           max(requested_at) AS last_requested_at
    FROM $judged_requests
    WHERE status IN (200, 403) AND path <> '/health'
    GROUP BY ALL
)
SELECT subject, scope, if(status = 200, 'in_use', 'not_granted') AS verdict, request_count,
       last_requested_at
FROM asked
UNION
SELECT subject, scope,
       if(regexp_full_match(scope, 'telemetry:(summary|model|app|guardrail):read'),
          'unused', 'ineffective'),
       0, NULL
FROM access_grants ANTI JOIN asked USING (subject, scope)
WHERE scope IS NOT NULL
