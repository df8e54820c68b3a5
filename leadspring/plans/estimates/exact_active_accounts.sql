WITH days AS (
    SELECT timezone('UTC', created_at)::DATE AS day, capability, account_id, count(*) AS actions
    FROM credit_usage
    WHERE account_id IS NOT NULL AND capability IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT usage_date, capability, sum(actions) FILTER (day = usage_date)::BIGINT AS actions,
       count(*) FILTER (day = usage_date) AS daily_accounts,
       count(DISTINCT account_id) AS weekly_accounts
FROM (SELECT DISTINCT day AS usage_date, capability FROM days) JOIN days USING (capability)
WHERE day BETWEEN usage_date - 6 AND usage_date
GROUP BY usage_date, capability
