SELECT post_id, item_no, (item ->> 'total_credits') IS NOT NULL AS is_old_format,
       item ->> 'workspace_id' AS workspace_id,
       item ->> 'account_id' AS account_id,
       item ->> 'email' AS email,
       coalesce(item ->> 'user_credits', item ->> 'total_credits')::DOUBLE AS user_credits,
       coalesce(item ->> 'user_actions', item ->> 'total_actions')::BIGINT AS user_actions,
       (item ->> 'edit_credits')::DOUBLE AS edit_credits,
       item ->> 'sfdc_lead_id' AS sfdc_lead_id,
       item ->> 'crm_status' AS crm_status
FROM {{posted_leads}}
