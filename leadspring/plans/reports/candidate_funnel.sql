WITH active AS (
    SELECT workspace_id, account_id, sum(micro_credits) AS micro
    FROM {{recent_usage}}
    WHERE workspace_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
),
over_threshold AS (FROM active SEMI JOIN {{workspace_credit_totals}} USING (workspace_id)),
positive_usage AS (FROM over_threshold WHERE micro > 0),
eligible_workspace AS (FROM positive_usage SEMI JOIN {{eligible_workspaces}} USING (workspace_id)),
eligible_account AS (FROM eligible_workspace SEMI JOIN {{eligible_accounts}} USING (account_id)),
not_sent AS (FROM eligible_account ANTI JOIN sent_leads USING (account_id)),
survivors AS (
    SELECT 1 AS stage_no, * FROM active
    UNION ALL SELECT 2, * FROM over_threshold
    UNION ALL SELECT 3, * FROM positive_usage
    UNION ALL SELECT 4, * FROM eligible_workspace
    UNION ALL SELECT 5, * FROM eligible_account
    UNION ALL SELECT 6, * FROM not_sent
)
SELECT stage_no, stage, count(account_id) AS pairs, count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT account_id) AS accounts, coalesce(sum(micro), 0)::DOUBLE / 1e6 AS credits
FROM (VALUES
    (1, 'active'), (2, 'over_threshold'), (3, 'positive_usage'), (4, 'eligible_workspace'),
    (5, 'eligible_account'), (6, 'not_sent')
) AS stages(stage_no, stage)
LEFT JOIN survivors USING (stage_no)
GROUP BY ALL
