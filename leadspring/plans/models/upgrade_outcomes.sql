WITH latest AS (
    SELECT DISTINCT ON (workspace_id) *, TIMESTAMPTZ '2026-04-27 00:00:00+00' AS scored_at
    FROM workspace_changes
    WHERE changed_at < scored_at
    ORDER BY workspace_id, changed_at DESC, change_id DESC
)
SELECT workspace_id,
       (
           SELECT coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 FROM credit_usage
           WHERE workspace_id = latest.workspace_id
             AND created_at >= scored_at - INTERVAL 672 HOUR AND created_at < scored_at
       ) AS prior_credits,
       EXISTS (
           FROM {{paid_changes}}
           WHERE workspace_id = latest.workspace_id
             AND changed_at >= scored_at AND changed_at < scored_at + INTERVAL 504 HOUR
       ) AS upgraded
FROM latest
WHERE NOT is_deleted AND lower(plan_name) = 'basic'
