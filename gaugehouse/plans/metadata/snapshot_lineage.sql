WITH RECURSIVE links AS (
    SELECT child.snapshot_id, child.table_name, parent.snapshot_id AS parent_id
    FROM table_snapshots child
    LEFT JOIN table_snapshots parent
      ON parent.snapshot_id = child.parent_id
     AND parent.table_name = child.table_name
     AND parent.committed_at < child.committed_at
), descent AS (
    SELECT snapshot_id, table_name, snapshot_id AS root_id, 0::BIGINT AS depth
    FROM links
    WHERE parent_id IS NULL
    UNION ALL
    SELECT links.snapshot_id, links.table_name, root_id, depth + 1
    FROM descent JOIN links ON links.parent_id = descent.snapshot_id
), ascent AS (
    SELECT snapshot_id FROM $ranked_snapshots WHERE recency = 1
    UNION ALL
    SELECT parent_id FROM ascent JOIN links USING (snapshot_id) WHERE parent_id IS NOT NULL
)
SELECT *, snapshot_id IN (FROM ascent) AS in_current_history
FROM descent
