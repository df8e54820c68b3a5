WITH seen AS (
    SELECT run_date, workspace_id, account_id, sum(micro_credits) AS user_micro,
           sum(sum(micro_credits)) OVER (PARTITION BY run_date, workspace_id) AS workspace_micro
    FROM {{daily_runs}}
    JOIN credit_usage ON received_at <= run_at AND created_at >= run_at - INTERVAL 168 HOUR
    WHERE run_date >= DATE '2026-03-24'
    GROUP BY run_date, workspace_id, account_id
)
SELECT run_date, workspace_id, account_id, user_micro::DOUBLE / 1e6 AS user_credits,
       workspace_micro::DOUBLE / 1e6 AS workspace_total_credits
FROM seen
SEMI JOIN {{eligible_workspaces}} USING (workspace_id)
SEMI JOIN {{eligible_accounts}} USING (account_id)
WHERE user_micro > 0 AND workspace_micro > 60000000
QUALIFY run_date = min(run_date) OVER (PARTITION BY account_id)
