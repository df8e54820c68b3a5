SELECT account_id, count(*) AS ledger_rows, count(DISTINCT batch_id) AS batches,
       count(DISTINCT workspace_id) AS workspaces,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM sent_leads
WHERE account_id IS NOT NULL
GROUP BY account_id
