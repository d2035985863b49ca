WITH groups AS (
    SELECT (3 - bit_count(grouping(org_unit, app_id, provider)))::INT AS depth,
           org_unit, app_id, provider, count(*) AS request_count,
           sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::BIGINT AS total_tokens
    FROM $windowed_events
    WHERE window_name = '7d'
    GROUP BY ROLLUP (org_unit, app_id, provider)
)
SELECT child.*, child.total_tokens / nullif(parent.total_tokens, 0) AS share_of_parent
FROM groups child
LEFT JOIN groups parent
  ON parent.depth = child.depth - 1
 AND parent.org_unit IS NOT DISTINCT FROM if(child.depth > 1, child.org_unit, NULL)
 AND parent.app_id IS NOT DISTINCT FROM if(child.depth > 2, child.app_id, NULL)
WHERE child.request_count >= 10
