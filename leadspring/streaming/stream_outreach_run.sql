WITH usage AS (
    FROM {{recent_usage}} SEMI JOIN {{eligible_workspaces}} USING (workspace_id)
), passing AS (
    SELECT workspace_id, received_at AS qualified_at,
           sum(sum(micro_credits)) OVER (PARTITION BY workspace_id ORDER BY received_at) AS total
    FROM usage
    GROUP BY workspace_id, received_at
    QUALIFY total > 60000000
), positive AS (
    SELECT workspace_id, account_id, received_at AS since,
           lead(received_at) OVER timeline AS until, sum(sum(micro_credits)) OVER timeline AS own
    FROM usage
    SEMI JOIN {{eligible_accounts}} USING (account_id)
    ANTI JOIN sent_leads USING (account_id)
    GROUP BY workspace_id, account_id, received_at
    WINDOW timeline AS (PARTITION BY workspace_id, account_id ORDER BY received_at)
    QUALIFY own > 0
)
SELECT DISTINCT ON (account_id)
       account_id, positive.workspace_id, qualified_at,
       total::DOUBLE / 1e6 AS workspace_total_credits, own::DOUBLE / 1e6 AS user_credits
FROM positive
ASOF JOIN passing ON passing.workspace_id = positive.workspace_id AND since <= qualified_at
WHERE until IS NULL OR qualified_at < until
ORDER BY account_id, qualified_at, positive.workspace_id
