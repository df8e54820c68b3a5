WITH stored AS (
    SELECT DISTINCT ON (workspace_id) *
    FROM workspaces
    WHERE workspace_id IS NOT NULL
    ORDER BY ALL NULLS LAST
), latest AS (
    SELECT DISTINCT ON (workspace_id) *
    FROM workspace_changes
    ORDER BY workspace_id, changed_at DESC, change_id DESC
)
SELECT workspace_id, workspace_name,
       IF(change_id IS NULL, stored.plan_name, latest.plan_name) AS plan_name,
       workspace_created_at,
       IF(change_id IS NULL, stored.billable_accounts, latest.billable_accounts)
           AS billable_accounts,
       is_internal_workspace,
       coalesce(lower(stored.plan_name) = 'basic'
                AND lower(latest.plan_name) IN ('starter', 'team', 'enterprise'), false)
           AS became_paid
FROM stored FULL JOIN latest USING (workspace_id)
WHERE is_deleted IS NOT TRUE
