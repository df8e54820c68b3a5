WITH settings AS (
    SELECT lookback_days, unnest([15, 30, 60, 120, 240, 480]) AS threshold
    FROM (VALUES (1), (7), (14), (28)) AS lookbacks(lookback_days)
), users AS (
    SELECT lookback_days, threshold, workspace_id, account_id
    FROM settings JOIN credit_usage
      ON created_at >= TIMESTAMPTZ '2026-05-18 09:00:00+00' - to_hours(24 * lookback_days)
    GROUP BY lookback_days, threshold, workspace_id, account_id
    WINDOW workspace AS (PARTITION BY lookback_days, threshold, workspace_id)
    QUALIFY sum(micro_credits) > 0 AND sum(sum(micro_credits)) OVER workspace > threshold * 1000000
), found AS (
    SELECT *, NOT EXISTS (FROM sent_leads WHERE account_id = users.account_id) AS is_new
    FROM users
    SEMI JOIN {{eligible_workspaces}} USING (workspace_id)
    SEMI JOIN {{eligible_accounts}} USING (account_id)
)
SELECT lookback_days, threshold, count(account_id) AS candidates,
       count(DISTINCT workspace_id) AS workspaces, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (is_new) AS new_accounts
FROM settings LEFT JOIN found USING (lookback_days, threshold)
GROUP BY ALL
