SELECT 'workspace' AS id_kind, workspace_id AS missing_id, count(*) AS actions,
       sum(micro_credits)::DOUBLE / 1e6 AS credits, max(created_at) AS last_used_at
FROM credit_usage ANTI JOIN workspaces USING (workspace_id)
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
UNION ALL
SELECT 'account', account_id, count(*), sum(micro_credits)::DOUBLE / 1e6, max(created_at)
FROM credit_usage ANTI JOIN accounts USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id
