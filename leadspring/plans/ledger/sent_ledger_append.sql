SELECT * EXCLUDE (batch_id, sent_at), false AS is_new FROM sent_leads
UNION ALL
SELECT account_id, workspace_id, email, first_name, last_name, domain, user_credits,
       sfdc_lead_id, sfdc_contact_id, true
FROM {{daily_outreach_run}}
