SELECT * FROM {{outreach_candidates}} ANTI JOIN sent_leads USING (account_id)
