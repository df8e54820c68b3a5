WITH deliveries AS (
    SELECT item ->> 'account_id' AS account_id, batch_id, min(posted_at) AS accepted_at
    FROM {{posted_leads}}
    WHERE accepted
    GROUP BY ALL
), repeated AS (
    SELECT account_id, count(*) AS batches,
           min(accepted_at) AS first_accepted_at, max(accepted_at) AS last_accepted_at
    FROM deliveries
    WHERE account_id IS NOT NULL
    GROUP BY ALL
    HAVING batches > 1
)
SELECT *,
       CASE WHEN EXISTS (
           FROM sent_leads
           WHERE sent_leads.account_id = repeated.account_id AND sent_at < last_accepted_at
       ) THEN 'ledger_ignored' WHEN EXISTS (
           FROM sent_leads WHERE sent_leads.account_id = repeated.account_id AND sent_at IS NULL
       ) THEN 'undated_record' ELSE 'not_recorded' END AS cause
FROM repeated
