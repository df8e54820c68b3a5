SELECT DISTINCT account_id, email, first_name, last_name, phone, domain
FROM accounts
WHERE account_id IS NOT NULL AND NOT is_internal_account
  AND NOT regexp_matches(lower(email), '@internal\.example|@staff\.example|\+test')
