WITH members AS (SELECT DISTINCT workspace_id, account_id FROM credit_usage)
SELECT DISTINCT a.workspace_id, b.workspace_id AS other
FROM members AS a JOIN members AS b USING (account_id)
WHERE a.workspace_id != b.workspace_id
