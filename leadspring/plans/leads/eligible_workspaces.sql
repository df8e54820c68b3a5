SELECT DISTINCT workspace_id, workspace_name, plan_name, workspace_created_at, billable_accounts
FROM workspaces
WHERE workspace_id IS NOT NULL AND NOT is_internal_workspace AND lower(plan_name) = 'basic'
  AND workspace_created_at >= TIMESTAMP '2026-03-23'
