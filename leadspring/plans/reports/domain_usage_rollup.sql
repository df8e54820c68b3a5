WITH members AS (
    SELECT DISTINCT account_id, lower(trim(domain, ' ')) AS domain_key,
           EXISTS (FROM sent_leads WHERE account_id = accounts.account_id) AS sent
    FROM accounts
    WHERE domain_key != ''
), used AS (
    SELECT *, coalesce(sum(micro_credits) OVER (PARTITION BY domain_key, account_id), 0) AS own
    FROM members JOIN {{recent_usage}} USING (account_id)
)
SELECT domain_key, count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT workspace_id) AS workspaces,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits,
       first(account_id ORDER BY own DESC, account_id) AS top_account_id,
       count(DISTINCT account_id) FILTER (sent) AS sent_accounts
FROM used
GROUP BY domain_key
