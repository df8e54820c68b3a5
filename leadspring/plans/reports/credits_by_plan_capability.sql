SELECT ['both', 'plan', 'capability', 'total'][grouping(plan_name, capability) + 1] AS grouped_by,
       plan_name, capability, coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits,
       count(*) AS actions, count(DISTINCT used.workspace_id) AS workspaces
FROM credit_usage AS used
LEFT JOIN {{workspace_plan_history}} AS history
       ON history.workspace_id = used.workspace_id
      AND created_at >= valid_from AND created_at < coalesce(valid_to, 'infinity')
GROUP BY CUBE (plan_name, capability)
HAVING actions > 0
