SELECT DISTINCT ON (account_id, workspace_id)
       account_id, item ->> 'workspace_id' AS workspace_id, item ->> 'email' AS email,
       item ->> 'first_name' AS first_name, item ->> 'last_name' AS last_name,
       item ->> 'domain' AS domain,
       coalesce(item ->> 'user_credits', item ->> 'total_credits')::DOUBLE AS total_credits,
       item ->> 'sfdc_lead_id' AS sfdc_lead_id, item ->> 'sfdc_contact_id' AS sfdc_contact_id,
       batch_id, posted_at AS sent_at
FROM (SELECT *, item ->> 'account_id' AS account_id FROM {{posted_leads}})
ANTI JOIN sent_leads USING (account_id)
WHERE accepted AND account_id IS NOT NULL
ORDER BY account_id, workspace_id, posted_at, post_id, item_no
