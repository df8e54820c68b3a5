WITH traces AS (
    SELECT batch_id, item_no FROM {{posted_leads}} WHERE accepted
    UNION ALL
    SELECT batch_id, NULL FROM sent_leads WHERE batch_id IS NOT NULL
)
SELECT batch_id, coalesce(max(item_no), 0)::BIGINT AS accepted_leads,
       count(*) - count(item_no) AS ledger_rows,
       CASE WHEN accepted_leads = 0 THEN 'unconfirmed'
            WHEN ledger_rows = 0 THEN 'unrecorded'
            WHEN ledger_rows < accepted_leads THEN 'short'
            ELSE 'surplus' END AS fault
FROM traces
GROUP BY batch_id
HAVING accepted_leads != ledger_rows
