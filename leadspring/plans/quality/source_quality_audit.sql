WITH crm AS (
    SELECT 'crm_leads' AS table_name, * FROM crm_leads
    UNION ALL
    SELECT 'crm_contacts', * FROM crm_contacts
), counts AS (
    SELECT 'credit_usage' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT credit_usage) AS repeated_row,
           count(*) FILTER (workspace_id IS NULL OR account_id IS NULL) AS null_id,
           count(*) - count(micro_credits) AS null_credits,
           count(*) FILTER (micro_credits < 0) AS negative_credits,
           count(*) - count(created_at) AS null_time,
           count(*) FILTER (created_at > received_at) AS future_time,
           count(*) - count(*)
               FILTER (capability IN (SELECT capability FROM {{named_capabilities}}))
               AS unnamed_capability
    FROM credit_usage
    UNION ALL BY NAME
    SELECT 'workspaces' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT workspaces) AS repeated_row,
           count(*) - count(workspace_id) AS null_id,
           count(*) FILTER (plan_name IS NULL OR workspace_created_at IS NULL
                            OR is_internal_workspace IS NULL) AS null_rule_input
    FROM workspaces
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT accounts) AS repeated_row,
           count(*) - count(account_id) AS null_id,
           count(*) FILTER (email IS NULL OR is_internal_account IS NULL) AS null_rule_input,
           count(*) FILTER (email LIKE ' %' OR email LIKE '% ') AS padded_email
    FROM accounts
    UNION ALL BY NAME
    SELECT table_name, count(lead_id) AS total_rows,
           count(lead_id) - count(DISTINCT (lead_id, email, created_at))
               FILTER (lead_id IS NOT NULL)
               AS repeated_row,
           count(lead_id) - count(nullif(email, '')) AS no_email,
           count(lead_id) - count(created_at) AS null_time,
           count(*) FILTER (email LIKE ' %' OR email LIKE '% ') AS padded_email
    FROM (VALUES ('crm_leads'), ('crm_contacts')) AS names(table_name)
    LEFT JOIN crm USING (table_name)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT 'sent_leads' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT sent_leads) AS repeated_row,
           count(*) - count(account_id) AS null_id
    FROM sent_leads
)
SELECT table_name, check_name, failing_rows, total_rows
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME check_name VALUE failing_rows
)
