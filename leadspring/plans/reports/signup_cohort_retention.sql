WITH starts AS (
    SELECT workspace_id, epoch_us(min(workspace_created_at)) AS started,
           date_trunc('week', min(workspace_created_at))::DATE AS cohort_week
    FROM workspaces
    WHERE workspace_id IS NOT NULL AND NOT is_internal_workspace
      AND workspace_created_at >= TIMESTAMP '2026-03-23'
    GROUP BY workspace_id
), weeks AS (
    SELECT workspace_id, cohort_week,
           ((epoch_us(created_at) - started) // 604800000000)::INT AS week_no,
           sum(micro_credits) AS micro
    FROM starts JOIN credit_usage USING (workspace_id)
    WHERE epoch_us(created_at) >= started
    GROUP BY ALL
)
SELECT cohort_week, week_no, cohort_size, count(*) AS active_workspaces,
       count(*) FILTER (micro > 60000000) AS over_threshold, count(*) / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM starts GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
