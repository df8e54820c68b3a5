WITH assigned AS (
    SELECT DISTINCT ON (workspace_id) *
    FROM holdout_arms
    WHERE workspace_id IS NOT NULL
    ORDER BY workspace_id, assigned_at, assignment_id
), paid AS (
    SELECT workspace_id, min(changed_at) AS paid_at
    FROM workspace_changes
    WHERE NOT is_deleted AND lower(plan_name) IN ('starter', 'team', 'enterprise')
    GROUP BY ALL
), outcomes AS (
    SELECT date_trunc('week', assigned_at)::DATE AS assigned_week, arm,
           paid_at <= assigned_at + INTERVAL 14 DAY AS upgraded
    FROM assigned LEFT JOIN paid USING (workspace_id)
    WHERE arm IN ('send', 'control') AND assigned_at <= TIMESTAMPTZ '2026-05-04 09:00:00+00'
      AND coalesce(paid_at > assigned_at, true)
), rates AS (
    SELECT assigned_week,
           count(*) FILTER (arm = 'send') AS send_workspaces,
           count(*) FILTER (arm = 'send' AND upgraded) AS send_upgraded,
           send_upgraded / nullif(send_workspaces, 0) AS send_rate,
           count(*) FILTER (arm = 'control') AS control_workspaces,
           count(*) FILTER (arm = 'control' AND upgraded) AS control_upgraded,
           control_upgraded / nullif(control_workspaces, 0) AS control_rate,
           send_rate - control_rate AS lift
    FROM outcomes
    GROUP BY ROLLUP (assigned_week)
), wilson AS (
    SELECT *,
           (send_upgraded + z * z / 2) / (send_workspaces + z * z) - send_rate AS s_shift,
           z * sqrt(send_upgraded * (1 - send_rate) + z * z / 4)
               / (send_workspaces + z * z) AS s_reach,
           (control_upgraded + z * z / 2) / (control_workspaces + z * z) - control_rate AS c_shift,
           z * sqrt(control_upgraded * (1 - control_rate) + z * z / 4)
               / (control_workspaces + z * z) AS c_reach
    FROM (SELECT *, 1.96::DOUBLE AS z FROM rates)
)
SELECT * EXCLUDE (z, s_shift, s_reach, c_shift, c_reach),
       lift - sqrt(pow(s_reach - s_shift, 2) + pow(c_reach + c_shift, 2)) AS ci_low,
       lift + sqrt(pow(s_reach + s_shift, 2) + pow(c_reach - c_shift, 2)) AS ci_high
FROM wilson
