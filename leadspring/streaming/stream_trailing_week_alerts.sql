WITH placed AS (
    SELECT workspace_id, micro_credits,
           time_bucket(INTERVAL 24 HOUR, created_at, TIMESTAMPTZ '2026-05-18 09:00:00+00')
               + to_hours(24 * unnest(range(1, 8))) AS window_end
    FROM credit_usage
    WHERE workspace_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT workspace_id, window_end, window_end - INTERVAL 168 HOUR AS window_start,
       sum(micro_credits)::DOUBLE / 1e6 AS credits, count(*) AS actions
FROM placed
GROUP BY workspace_id, window_end
HAVING sum(micro_credits) > 60000000
