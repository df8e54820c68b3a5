WITH RECURSIVE links AS MATERIALIZED {{linked_workspaces}},
routes(workspace_id, hops, nearest_paid_id) USING KEY (workspace_id) AS (
    SELECT DISTINCT workspace_id, 0, workspace_id
    FROM workspaces
    WHERE lower(plan_name) IN ('starter', 'team', 'enterprise')
    UNION ALL
    SELECT other, min(frontier.hops) + 1, min(frontier.nearest_paid_id)
    FROM routes AS frontier
    JOIN links USING (workspace_id)
    ANTI JOIN recurring.routes AS known ON known.workspace_id = other
    GROUP BY other
)
SELECT workspace_id, hops, nearest_paid_id
FROM (SELECT DISTINCT workspace_id FROM credit_usage WHERE workspace_id IS NOT NULL)
LEFT JOIN routes USING (workspace_id)
WHERE hops IS DISTINCT FROM 0
