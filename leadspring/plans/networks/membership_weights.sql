SELECT account_id, workspace_id, count(DISTINCT usage_id) AS weight
FROM credit_usage
WHERE account_id IS NOT NULL AND workspace_id IS NOT NULL
GROUP BY ALL
