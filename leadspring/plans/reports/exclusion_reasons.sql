WITH users AS (
    SELECT workspace_id, account_id, sum(micro_credits) AS user_micro,
           sum(sum(micro_credits)) OVER (PARTITION BY workspace_id) AS workspace_micro
    FROM {{recent_usage}}
    GROUP BY workspace_id, account_id
), known_workspaces AS (
    FROM workspaces WHERE workspace_id IS NOT NULL
), known_accounts AS (
    FROM accounts WHERE account_id IS NOT NULL
)
SELECT workspace_id, account_id,
       CASE WHEN coalesce(workspace_micro, 0) <= 60000000 THEN 'below_threshold'
            WHEN coalesce(user_micro, 0) <= 0 THEN 'no_net_usage'
            WHEN workspace_id NOT IN (SELECT workspace_id FROM known_workspaces)
                THEN 'unknown_workspace'
            WHEN workspace_id NOT IN (
                SELECT workspace_id FROM known_workspaces WHERE NOT is_internal_workspace
            ) THEN 'internal_workspace'
            WHEN workspace_id NOT IN (
                SELECT workspace_id FROM known_workspaces
                WHERE NOT is_internal_workspace AND lower(plan_name) = 'basic'
            ) THEN 'other_plan'
            WHEN workspace_id NOT IN (SELECT workspace_id FROM {{eligible_workspaces}})
                THEN 'old_workspace'
            WHEN account_id NOT IN (SELECT account_id FROM known_accounts) THEN 'unknown_account'
            WHEN account_id NOT IN (
                SELECT account_id FROM known_accounts WHERE NOT is_internal_account
            ) THEN 'internal_account'
            WHEN account_id NOT IN (SELECT account_id FROM {{eligible_accounts}})
                THEN 'excluded_email'
            WHEN account_id IN (SELECT account_id FROM sent_leads) THEN 'already_sent'
            ELSE 'send' END AS reason,
       user_micro::DOUBLE / 1e6 AS user_credits
FROM users
WHERE workspace_id IS NOT NULL AND account_id IS NOT NULL
