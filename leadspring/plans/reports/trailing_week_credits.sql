WITH weeks AS (
    SELECT run_date, workspace_id,
           coalesce(sum(micro_credits) FILTER (is_current), 0)::DOUBLE / 1e6 AS credits,
           coalesce(sum(micro_credits) FILTER (NOT is_current), 0)::DOUBLE / 1e6
               AS prior_week_credits,
           count(DISTINCT account_id) FILTER (is_current) AS active_accounts
    FROM (
        SELECT *, created_at >= run_at - INTERVAL 168 HOUR AS is_current
        FROM {{daily_runs}}
        JOIN credit_usage ON created_at >= run_at - INTERVAL 336 HOUR AND created_at < run_at
        WHERE workspace_id IS NOT NULL
    )
    GROUP BY run_date, workspace_id
    HAVING bool_or(is_current)
), streaks AS (
    SELECT *, run_date - (row_number() OVER (
        PARTITION BY workspace_id, credits > 60 ORDER BY run_date
    ))::INT AS streak
    FROM weeks
)
SELECT * EXCLUDE (streak),
       IF(credits > 60, row_number() OVER (
           PARTITION BY workspace_id, credits > 60, streak ORDER BY run_date
       ), 0)::INT AS days_over
FROM streaks
