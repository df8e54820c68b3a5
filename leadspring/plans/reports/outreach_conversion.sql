WITH contacts AS (
    SELECT workspace_id, min(sent_at) AS contacted_at FROM sent_leads GROUP BY ALL
), waits AS (
    SELECT date_trunc('week', timezone('UTC', contacted_at))::DATE AS contact_week,
           (epoch_us(min(changed_at)) - epoch_us(contacted_at)) / 3.6e9 AS waited
    FROM contacts LEFT JOIN {{paid_changes}} USING (workspace_id)
    WHERE workspace_id IS NOT NULL AND contacted_at IS NOT NULL
    GROUP BY workspace_id, contacted_at
)
SELECT contact_week, count(*) AS workspaces, count(*) FILTER (waited <= 0) AS already_paid,
       count(*) FILTER (waited > 0 AND waited <= 336) AS converted,
       converted / nullif(workspaces - already_paid, 0) AS conversion_rate,
       median(waited) FILTER (waited > 0 AND waited <= 336) AS median_hours
FROM waits
GROUP BY contact_week
