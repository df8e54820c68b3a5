SELECT DISTINCT ON (workspace_id)
       workspace_id, created_at AS crossed_at,
       (sum(micro_credits) OVER week)::DOUBLE / 1e6 AS credits, count(*) OVER week AS actions,
       min(created_at) OVER (PARTITION BY workspace_id) AS first_used_at
FROM credit_usage
WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
WINDOW week AS (
    PARTITION BY workspace_id ORDER BY epoch_us(created_at) RANGE 604800000000 PRECEDING
)
QUALIFY credits > 60
ORDER BY workspace_id, crossed_at
