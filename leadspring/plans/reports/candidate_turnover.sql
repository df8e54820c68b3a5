WITH seen AS (
    SELECT 'now' AS run, * FROM {{recent_usage}}
    UNION ALL
    SELECT 'before', * FROM credit_usage
    WHERE created_at >= TIMESTAMPTZ '2026-05-10 09:00:00+00'
      AND received_at <= TIMESTAMPTZ '2026-05-17 09:00:00+00'
), heavy AS (
    SELECT run, workspace_id FROM seen GROUP BY ALL HAVING sum(micro_credits) > 60000000
), qualifying AS (
    SELECT run, workspace_id, account_id FROM seen SEMI JOIN heavy USING (run, workspace_id)
    GROUP BY ALL HAVING sum(micro_credits) > 0
), moved AS (
    SELECT workspace_id, account_id, if(min(run) = 'now', 'entered', 'left') AS movement
    FROM qualifying GROUP BY ALL HAVING count(*) = 1
), causes AS (
    SELECT workspace_id, if(count(*) = 1, 'workspace', 'user') AS cause FROM heavy GROUP BY ALL
)
SELECT workspace_id, account_id, movement, cause,
       coalesce(sum(micro_credits) FILTER (run = 'before'), 0)::DOUBLE / 1e6 AS credits_before,
       coalesce(sum(micro_credits) FILTER (run = 'now'), 0)::DOUBLE / 1e6 AS credits_now
FROM moved
JOIN causes USING (workspace_id)
JOIN seen USING (workspace_id, account_id)
SEMI JOIN {{eligible_workspaces}} USING (workspace_id)
SEMI JOIN {{eligible_accounts}} USING (account_id)
GROUP BY ALL
