SELECT timezone('UTC', created_at)::DATE AS usage_date, workspace_id, account_id,
       sum(micro_credits)::BIGINT AS micro_credits, count(*) AS actions,
       least(4, greatest(0, timezone('UTC', max(received_at))::DATE - DATE '2026-05-14'))::INT
           AS last_load
FROM credit_usage
WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2, 3
