WITH states AS (
    SELECT workspace_id, changed_at AS valid_from,
           IF(is_deleted, NULL, lower(plan_name)) AS plan_name, is_deleted
    FROM workspace_changes
    QUALIFY row_number() OVER (PARTITION BY workspace_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    FROM states
    WINDOW timeline AS (PARTITION BY workspace_id ORDER BY valid_from)
    QUALIFY plan_name IS DISTINCT FROM lag(plan_name) OVER timeline
         OR is_deleted IS DISTINCT FROM lag(is_deleted) OVER timeline
)
SELECT workspace_id, valid_from,
       lead(valid_from) OVER (PARTITION BY workspace_id ORDER BY valid_from) AS valid_to,
       plan_name, is_deleted
FROM starts
