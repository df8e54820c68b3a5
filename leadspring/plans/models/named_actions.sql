SELECT account_id, capability, created_at
FROM credit_usage SEMI JOIN {{named_capabilities}} USING (capability)
WHERE account_id IS NOT NULL
