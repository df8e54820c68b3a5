SELECT workspace_id, account_id, workspace_total_credits,
       sum(micro_credits)::DOUBLE / 1e6 AS user_credits,
       count(*) AS user_actions,
       user_credits / workspace_total_credits AS workspace_share
FROM {{recent_usage}} JOIN {{workspace_credit_totals}} USING (workspace_id)
WHERE account_id IS NOT NULL
GROUP BY workspace_id, account_id, workspace_total_credits
HAVING sum(micro_credits) > 0
