SELECT workspace_id, seats, count(DISTINCT account_id) AS active_accounts,
       active_accounts - seats AS extra_seats,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
FROM {{recent_usage}}
JOIN (
    SELECT workspace_id, max(billable_accounts) AS seats
    FROM workspaces
    WHERE NOT is_internal_workspace
    GROUP BY workspace_id
) USING (workspace_id)
GROUP BY workspace_id, seats
HAVING active_accounts > seats
