WITH offsets AS (
    SELECT unnest(range(-14, 14))::INT AS day_offset
), observed AS (
    SELECT account_id, day_offset, contacted_at + to_hours(24 * day_offset) AS day_start
    FROM offsets, (SELECT account_id, min(sent_at) AS contacted_at FROM sent_leads GROUP BY ALL)
    WHERE account_id IS NOT NULL AND day_start
        BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-05-17 09:00:00+00'
)
SELECT day_offset, count(DISTINCT observed.account_id) AS observed_accounts,
       count(DISTINCT used.account_id) AS active_accounts, count(usage_id) AS actions,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
FROM offsets
LEFT JOIN observed USING (day_offset)
LEFT JOIN credit_usage AS used
       ON used.account_id = observed.account_id
      AND created_at >= day_start AND created_at < day_start + INTERVAL 24 HOUR
GROUP BY day_offset
