SELECT workspace_id, workspace_name, account_id, plan_name, workspace_created_at,
       billable_accounts, workspace_total_credits,
       profiles.* EXCLUDE (workspace_id, account_id, other_credits, other_actions),
       people.* EXCLUDE (account_id),
       sfdc_lead_id, sfdc_contact_id
FROM {{user_capability_pivot}} AS profiles
JOIN {{workspace_credit_totals}} USING (workspace_id)
JOIN {{eligible_workspaces}} USING (workspace_id)
JOIN {{eligible_accounts}} AS people USING (account_id)
LEFT JOIN {{crm_lookup}} ON email_key = lower(email)
WHERE user_credits > 0
