SELECT run_date, workspace_id,
       IF(sum(micro_credits) > 60000000, 'missed', 'wrongly_passed') AS verdict,
       coalesce(sum(micro_credits) FILTER (received_at <= run_at), 0)::DOUBLE / 1e6 AS seen_credits,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS final_credits,
       count(*) FILTER (received_at > run_at) AS late_actions
FROM {{daily_runs}}
JOIN credit_usage ON created_at >= run_at - INTERVAL 168 HOUR AND created_at < run_at
WHERE run_date >= DATE '2026-03-24' AND workspace_id IS NOT NULL
GROUP BY run_date, workspace_id
HAVING (seen_credits > 60) != (final_credits > 60)
