WITH uses AS (
    SELECT account_id, capability, count(*) OVER (PARTITION BY capability) AS users
    FROM credit_usage SEMI JOIN {{named_capabilities}} USING (capability)
    WHERE account_id IS NOT NULL
    GROUP BY account_id, capability
)
SELECT a.capability AS capability_a, b.capability AS capability_b, count(*) AS both_accounts,
       both_accounts / a.users AS confidence,
       confidence / (b.users / (SELECT count(DISTINCT account_id) FROM uses)) AS lift
FROM uses AS a JOIN uses AS b ON a.account_id = b.account_id AND a.capability != b.capability
GROUP BY a.capability, b.capability, a.users, b.users
