SELECT DISTINCT change_id, workspace_id, changed_at
FROM workspace_changes
WHERE NOT is_deleted AND lower(plan_name) IN ('starter', 'team', 'enterprise')
