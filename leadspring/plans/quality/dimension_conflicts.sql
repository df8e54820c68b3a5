SELECT 'workspaces' AS table_name, workspace_id AS entity_id, count(*) AS row_count,
       count(DISTINCT workspaces) AS variants,
       concat_ws(',',
           IF(count(DISTINCT [workspace_name]) > 1, 'workspace_name', NULL),
           IF(count(DISTINCT [plan_name]) > 1, 'plan_name', NULL),
           IF(count(DISTINCT [workspace_created_at]) > 1, 'workspace_created_at', NULL),
           IF(count(DISTINCT [billable_accounts]) > 1, 'billable_accounts', NULL),
           IF(count(DISTINCT [is_internal_workspace]) > 1, 'is_internal_workspace', NULL)
       ) AS differing_columns
FROM workspaces
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
HAVING variants > 1
UNION ALL
SELECT 'accounts', account_id, count(*), count(DISTINCT accounts) AS variants,
       concat_ws(',',
           IF(count(DISTINCT [email]) > 1, 'email', NULL),
           IF(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
           IF(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
           IF(count(DISTINCT [phone]) > 1, 'phone', NULL),
           IF(count(DISTINCT [domain]) > 1, 'domain', NULL),
           IF(count(DISTINCT [is_internal_account]) > 1, 'is_internal_account', NULL)
       )
FROM accounts
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING variants > 1
