SELECT count(*) FILTER (ledger.account_id IS NULL) AS sent,
       count(ledger.account_id) AS skipped,
       count(*) AS total
FROM {{outreach_candidates}} AS leads
LEFT JOIN (SELECT DISTINCT account_id FROM sent_leads) AS ledger
       ON ledger.account_id = leads.account_id
