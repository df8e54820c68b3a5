WITH leads AS (
    SELECT account_id FROM {{daily_outreach_run}}
), ledger AS (
    SELECT account_id, 1 AS since FROM sent_leads UNION ALL SELECT account_id, 3 FROM leads
)
SELECT start_no,
       (SELECT count(*) FROM leads WHERE start_no >= 2) AS accepted_rows,
       (SELECT count(*) FROM ledger WHERE start_no >= since) AS ledger_rows,
       (SELECT count(DISTINCT account_id) FROM ledger WHERE start_no >= since) AS ledger_accounts
FROM (VALUES (1), (2), (3), (4)) AS starts(start_no)
