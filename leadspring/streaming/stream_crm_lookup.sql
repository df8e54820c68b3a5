SELECT email_key, sfdc_lead_id, sfdc_contact_id FROM {{crm_lookup}}
