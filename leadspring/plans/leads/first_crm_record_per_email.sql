WITH records AS (
    SELECT 'lead' AS source, lead_id AS record_id, email, created_at FROM crm_leads
    UNION
    SELECT 'contact', contact_id, email, created_at FROM crm_contacts
)
SELECT DISTINCT ON (source, email_key)
       source, lower(email) AS email_key, record_id, created_at,
       count(*) OVER (PARTITION BY source, lower(email)) AS records
FROM records
WHERE email != ''
ORDER BY source, email_key, created_at NULLS FIRST, record_id
