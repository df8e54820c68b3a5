WITH runs(run_no, threshold) AS (
    VALUES (1, 1e12), (2, 250.5), (3, 60), (4, 60)
), leads AS (
    SELECT run_no,
           run_no = min(run_no) OVER (PARTITION BY account_id)
               AND NOT EXISTS (FROM sent_leads WHERE account_id = found.account_id) AS is_new
    FROM runs JOIN {{outreach_candidates}} AS found ON workspace_total_credits > threshold
)
SELECT run_no, threshold::DOUBLE AS threshold, count(*) FILTER (is_new) AS sent,
       count(*) FILTER (NOT is_new) AS skipped, count(is_new) AS total
FROM runs LEFT JOIN leads USING (run_no)
GROUP BY ALL
