WITH leads AS (
    SELECT *, item ->> 'account_id' AS account_id FROM {{posted_leads}}
)
SELECT DISTINCT ON (account_id)
       account_id, item ->> 'workspace_id' AS workspace_id, item ->> 'email' AS email,
       batch_id, http_status, posted_at,
       count(DISTINCT post_id) OVER (PARTITION BY account_id) AS failed_posts
FROM leads
ANTI JOIN sent_leads USING (account_id)
ANTI JOIN (FROM leads WHERE accepted) USING (account_id)
WHERE account_id IS NOT NULL
ORDER BY account_id, posted_at DESC, post_id DESC, item_no DESC
