WITH addresses AS (
    SELECT DISTINCT account_id, lower(trim(email, ' ')) AS email_key
    FROM {{eligible_accounts}}
    SEMI JOIN {{candidate_users}} USING (account_id)
    ANTI JOIN sent_leads USING (account_id)
)
SELECT addresses.account_id, email_key,
       count(DISTINCT sent_leads.account_id) AS earlier_accounts, max(sent_at) AS last_sent_at
FROM addresses JOIN sent_leads ON email_key = lower(trim(email, ' '))
WHERE email_key != ''
GROUP BY ALL
