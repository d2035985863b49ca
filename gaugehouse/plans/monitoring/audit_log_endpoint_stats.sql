WITH documents AS (
    SELECT logged_at, line, if(json_valid(line[26:]), line[26:], NULL)::JSON AS doc
    FROM audit_lines
    WHERE starts_with(line, 'INFO:telemetry_api.audit:')
), requests AS (
    SELECT doc ->> 'request_id' AS request_id, doc ->> 'path' AS path,
           TRY_CAST(regexp_extract(doc -> 'status', '^-?\d+\z') AS INT) AS status,
           TRY_CAST((doc -> 'duration_ms')::VARCHAR AS DOUBLE) AS duration
    FROM documents
    WHERE request_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, line) = 1
)
SELECT CASE
           WHEN path IN ('/health', '/v1/platform/summary', '/v1/guardrails/summary') THEN path
           WHEN regexp_full_match(path, '/v1/(models/[^/]+/(latency|usage)|apps/[^/]+/health)')
               THEN regexp_replace(path, '^(/v1/\w+/)[^/]+', '\1NAME')
           ELSE 'other'
       END AS endpoint,
       status, count(*) AS request_count, avg(duration) AS avg_duration_ms,
       list(duration ORDER BY duration)[ceil(0.95 * count(duration))::BIGINT] AS p95_duration_ms
FROM requests
GROUP BY endpoint, status
