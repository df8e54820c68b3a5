SELECT DISTINCT account_id, email, sfdc_lead_id, sfdc_contact_id
FROM accounts LEFT JOIN {{crm_lookup}} ON email_key = lower(email)
WHERE account_id IS NOT NULL
