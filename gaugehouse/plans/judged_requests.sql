-- Every metric request with the scope that it needs and the status that it gets.
SELECT *,
       CASE
           WHEN path = '/health' THEN 200
           WHEN required_scope IS NULL THEN 404
           WHEN NOT EXISTS (FROM access_grants g WHERE g.subject = r.subject) THEN 401
           WHEN window_name NOT IN ('1h', '6h', '24h', '7d') THEN 422
           WHEN NOT EXISTS (
               FROM access_grants g WHERE g.subject = r.subject AND g.scope = r.required_scope
           ) THEN 403
           ELSE 200
       END AS status
FROM (
    SELECT *,
           'telemetry:' || CASE
               WHEN path = '/v1/platform/summary' THEN 'summary'
               WHEN path = '/v1/guardrails/summary' THEN 'guardrail'
               WHEN regexp_full_match(path, '/v1/models/[^/]+/(latency|usage)') THEN 'model'
               WHEN regexp_full_match(path, '/v1/apps/[^/]+/health') THEN 'app'
           END || ':read' AS required_scope
    FROM metric_requests
) r
