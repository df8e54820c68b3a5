SELECT time_bucket(INTERVAL 1 HOUR, created_at, 'UTC') AS hour_start, capability,
       count(*) FILTER (NOT is_late) AS actions,
       coalesce(sum(micro_credits) FILTER (NOT is_late), 0)::DOUBLE / 1e6 AS credits,
       count(*) FILTER (is_late) AS late_actions
FROM (SELECT DISTINCT *, received_at > created_at + INTERVAL 24 HOUR AS is_late FROM credit_usage)
WHERE created_at IS NOT NULL
GROUP BY hour_start, capability
