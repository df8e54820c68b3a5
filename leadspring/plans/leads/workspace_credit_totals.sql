SELECT workspace_id, sum(micro_credits)::DOUBLE / 1e6 AS workspace_total_credits
FROM {{recent_usage}}
GROUP BY workspace_id
HAVING sum(micro_credits) > 60000000
