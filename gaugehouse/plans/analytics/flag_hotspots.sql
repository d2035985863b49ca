WITH flags AS (
    SELECT app_id, provider, org_unit, region, unnest(['anomaly', 'pii', 'policy']) AS flag_name,
           unnest([is_anomaly_simulated, pii_detected, content_policy_violated]) AS raised
    FROM $flattened_events
), segments AS (
    SELECT flag_name, app_id, provider, org_unit, region, count(*) AS request_count,
           count(*) FILTER (raised) AS flagged_count,
           4 - bit_count(grouping(app_id, provider, org_unit, region)) AS fixed
    FROM flags
    GROUP BY flag_name, CUBE (app_id, provider, org_unit, region)
)
SELECT s.* EXCLUDE (fixed),
       (s.flagged_count / s.request_count) / (whole.flagged_count / whole.request_count) AS lift
FROM segments s
JOIN segments whole ON whole.flag_name = s.flag_name AND whole.fixed = 0
WHERE s.fixed IN (1, 2)
  AND s.fixed = list_count([s.app_id, s.provider, s.org_unit, s.region])
  AND s.request_count >= 10
  AND s.flagged_count >= 5
  AND s.flagged_count * whole.request_count >= 2 * s.request_count * whole.flagged_count
