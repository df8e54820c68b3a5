WITH stored AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM credit_usage
), fed AS (
    SELECT * EXCLUDE (line_id, status)
    FROM {{usage_feed_normalize}}
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY usage_id)
), changed AS (
    FROM fed EXCEPT FROM stored
)
SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN changed USING (usage_id)
UNION ALL
SELECT *, IF(usage_id IN (SELECT usage_id FROM stored), 'updated', 'inserted') FROM changed
