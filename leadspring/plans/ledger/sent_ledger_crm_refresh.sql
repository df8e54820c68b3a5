SELECT account_id, workspace_id, email, sent_at,
       coalesce(sent.sfdc_lead_id, crm.sfdc_lead_id) AS sfdc_lead_id,
       coalesce(sent.sfdc_contact_id, crm.sfdc_contact_id) AS sfdc_contact_id,
       (sent.sfdc_lead_id IS NULL AND crm.sfdc_lead_id IS NOT NULL)
           OR (sent.sfdc_contact_id IS NULL AND crm.sfdc_contact_id IS NOT NULL) AS changed
FROM sent_leads AS sent LEFT JOIN {{crm_lookup}} AS crm ON email_key = lower(email)
