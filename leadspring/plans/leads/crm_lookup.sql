SELECT email_key,
       min(record_id) FILTER (source = 'lead') AS sfdc_lead_id,
       min(record_id) FILTER (source = 'contact') AS sfdc_contact_id
FROM {{first_crm_record_per_email}}
GROUP BY email_key
