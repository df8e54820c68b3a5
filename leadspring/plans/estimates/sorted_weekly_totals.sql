WITH totals AS (
    SELECT date_trunc('week', timezone('UTC', created_at))::DATE AS week_start,
           coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
    FROM credit_usage
    WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY week_start, workspace_id
)
SELECT week_start, list(credits ORDER BY credits) AS totals FROM totals GROUP BY week_start
