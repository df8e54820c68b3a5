WITH latest AS (
    SELECT DISTINCT ON (workspace_id) *
    FROM workspace_changes
    WHERE changed_at <= TIMESTAMPTZ '2026-05-18 09:00:00+00'
    ORDER BY workspace_id, changed_at DESC, change_id DESC
)
SELECT workspace_id, account_id, user_credits,
       CASE WHEN is_deleted THEN 'closed' ELSE 'paying' END AS status, changed_at
FROM {{candidate_users}}
JOIN latest USING (workspace_id)
ANTI JOIN sent_leads USING (account_id)
WHERE is_deleted OR lower(plan_name) IN ('starter', 'team', 'enterprise')
