WITH leads AS (
    SELECT 'post' AS source, post_id, item_no, item ->> 'account_id' AS account_id,
           item ->> 'workspace_id' AS workspace_id, item ->> 'email' AS email,
           item ->> 'first_name' AS first_name, item ->> 'last_name' AS last_name,
           item ->> 'phone' AS phone, posted_at AS sent_at
    FROM {{posted_leads}}
    UNION ALL BY NAME
    SELECT 'ledger' AS source, account_id, workspace_id, email, first_name, last_name, sent_at
    FROM sent_leads
), judged AS (
    SELECT *, coalesce(sent_at < TIMESTAMPTZ '2026-04-18 09:00:00+00', false)
              OR NOT EXISTS (FROM accounts WHERE accounts.account_id = leads.account_id) AS purged
    FROM leads
)
SELECT source, post_id, item_no, account_id, workspace_id,
       CASE WHEN NOT purged THEN email END AS email,
       CASE WHEN NOT purged THEN first_name END AS first_name,
       CASE WHEN NOT purged THEN last_name END AS last_name,
       CASE WHEN NOT purged THEN phone END AS phone,
       purged
FROM judged
