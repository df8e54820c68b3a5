WITH weeks AS (
    SELECT *, floor(epoch(created_at - TIMESTAMPTZ '2026-05-11 09:00:00+00') / 604800) AS week
    FROM credit_usage
    WHERE workspace_id IS NOT NULL
)
SELECT workspace_id,
       coalesce(sum(micro_credits) FILTER (week = -1), 0)::DOUBLE / 1e6 AS last_week_credits,
       coalesce(sum(micro_credits) FILTER (week = 0), 0)::DOUBLE / 1e6 AS actual_credits
FROM weeks
GROUP BY workspace_id
HAVING bool_or(week BETWEEN -4 AND -1)
