SELECT capability, workspace_id,
       sum(count(*)) OVER (PARTITION BY capability)::BIGINT AS capability_actions,
       count(*) AS actions
FROM credit_usage SEMI JOIN {{named_capabilities}} USING (capability)
WHERE workspace_id IS NOT NULL
GROUP BY capability, workspace_id
