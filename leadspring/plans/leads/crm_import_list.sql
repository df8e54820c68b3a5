WITH addresses AS (
    SELECT email FROM accounts UNION SELECT email FROM crm_leads
    UNION SELECT email FROM crm_contacts
), parts AS (
    SELECT email, string_split(lower(trim(email, ' ')), '@') AS halves FROM addresses
), mailboxes AS (
    SELECT email, split_part(halves[1], '+', 1) || '@' || halves[2] AS mailbox
    FROM parts
    WHERE len(halves) = 2 AND split_part(halves[1], '+', 1) != '' AND halves[2] != ''
), known AS (
    SELECT mailbox FROM mailboxes
    WHERE email IN (SELECT email FROM crm_leads UNION SELECT email FROM crm_contacts)
)
SELECT DISTINCT ON (mailbox) mailbox, workspace_id, account_id, first_name, last_name, user_credits
FROM {{candidate_users}}
JOIN {{eligible_accounts}} USING (account_id)
JOIN mailboxes USING (email)
ANTI JOIN known USING (mailbox)
ORDER BY mailbox, user_credits DESC, workspace_id, account_id,
         first_name NULLS FIRST, last_name NULLS FIRST
