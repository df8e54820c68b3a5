SELECT change_id, paid.workspace_id, changed_at, count(usage_id) AS actions,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits,
       first(capability ORDER BY created_at DESC, usage_id DESC) AS last_capability
FROM {{paid_changes}} AS paid
LEFT JOIN (SELECT DISTINCT * FROM credit_usage) AS used
       ON used.workspace_id = paid.workspace_id
      AND created_at >= changed_at - INTERVAL 24 HOUR AND created_at < changed_at
GROUP BY change_id, paid.workspace_id, changed_at
