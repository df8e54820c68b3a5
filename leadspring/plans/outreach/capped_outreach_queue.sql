WITH ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY workspace_total_credits DESC, user_credits DESC, workspace_id, account_id
    ) AS place
    FROM {{candidate_users}} ANTI JOIN sent_leads USING (account_id)
), people AS (
    FROM ranked QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY place) = 1
), shortlist AS (
    FROM people QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY place) <= 3
)
SELECT (row_number() OVER (ORDER BY place))::INT AS queue_no, * EXCLUDE (place)
FROM shortlist
QUALIFY queue_no <= 100
