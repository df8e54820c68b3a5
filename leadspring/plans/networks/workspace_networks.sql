WITH RECURSIVE links AS MATERIALIZED {{linked_workspaces}},
networks(workspace_id, network_id) USING KEY (workspace_id) AS (
    SELECT DISTINCT workspace_id, workspace_id FROM credit_usage WHERE workspace_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM networks AS changed
    JOIN links USING (workspace_id)
    JOIN recurring.networks AS known ON known.workspace_id = other
    WHERE changed.network_id < known.network_id
    GROUP BY other
)
SELECT workspace_id, network_id, count(*) OVER network AS network_size,
       coalesce(sum(micro) OVER network, 0)::DOUBLE / 1e6 AS network_credits,
       network_credits > 60 AND max(micro) OVER network <= 60000000 AS passes_only_together
FROM networks
LEFT JOIN (SELECT workspace_id, sum(micro_credits) AS micro FROM {{recent_usage}} GROUP BY ALL)
     USING (workspace_id)
WINDOW network AS (PARTITION BY network_id)
