WITH actions AS (
    SELECT *, created_at > lag(created_at) OVER timeline + INTERVAL 30 MINUTE AS follows_gap
    FROM (SELECT DISTINCT * FROM credit_usage)
    WHERE workspace_id IS NOT NULL AND account_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY workspace_id, account_id ORDER BY created_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER timeline AS session_no
    FROM actions
    WINDOW timeline AS (PARTITION BY workspace_id, account_id ORDER BY created_at)
)
SELECT workspace_id, account_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS actions, coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
FROM numbered
GROUP BY workspace_id, account_id, session_no
