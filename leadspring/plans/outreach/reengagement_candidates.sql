SELECT workspace_id, account_id, user_credits, last_sent_at,
       ((epoch_us(TIMESTAMP '2026-05-18 09:00:00') - epoch_us(last_sent_at)) // 86400000000)::INT
           AS days_since
FROM {{candidate_users}}
JOIN (SELECT account_id, max(sent_at) AS last_sent_at FROM sent_leads GROUP BY ALL)
     USING (account_id)
WHERE last_sent_at <= TIMESTAMPTZ '2026-04-27 09:00:00+00'
