WITH days AS (
    SELECT workspace_id, timezone('UTC', created_at)::DATE AS usage_date,
           sum(micro_credits) AS micro
    FROM credit_usage
    GROUP BY ALL
)
SELECT today.workspace_id, today.usage_date, today.micro::DOUBLE / 1e6 AS credits,
       sum(earlier.micro)::DOUBLE / 1e6 / 14 AS baseline_credits,
       credits / baseline_credits AS ratio
FROM days AS today
JOIN days AS earlier ON earlier.workspace_id = today.workspace_id
                    AND today.usage_date - earlier.usage_date BETWEEN 1 AND 14
GROUP BY today.workspace_id, today.usage_date, today.micro
HAVING today.micro > 60000000 AND sum(earlier.micro) > 0
   AND 14 * today.micro > 5 * sum(earlier.micro)
