SELECT workspace_id, account_id, workspace_total_credits, user_credits
FROM {{user_credit_totals}}
SEMI JOIN {{eligible_workspaces}} USING (workspace_id)
SEMI JOIN {{eligible_accounts}} USING (account_id)
