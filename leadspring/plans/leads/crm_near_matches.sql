WITH addresses AS (
    SELECT account_id, NULL AS lead_id, lower(trim(email, ' ')) AS address
    FROM accounts
    WHERE account_id IS NOT NULL
      AND NOT EXISTS (FROM crm_leads WHERE lower(crm_leads.email) = lower(accounts.email))
    UNION
    SELECT NULL, lead_id, lower(trim(email, ' ')) FROM crm_leads
), mailboxes AS (
    SELECT account_id, lead_id, split_part(split_part(address, '@', 1), '+', 1) AS name,
           split_part(address, '@', 2) AS host
    FROM addresses
    WHERE len(string_split(address, '@')) = 2 AND name != '' AND host != ''
), pairs AS MATERIALIZED (
    SELECT a.account_id, b.lead_id, a.name AS x, b.name AS y
    FROM mailboxes AS a JOIN mailboxes AS b USING (host)
    -- DuckDB counts edits in bytes, and a code point has up to four.
    WHERE a.account_id IS NOT NULL AND b.lead_id IS NOT NULL AND levenshtein(a.name, b.name) <= 4
), cut AS (
    SELECT *, unnest(range(greatest(length(x), length(y)))) AS kept FROM pairs
)
SELECT account_id, lead_id, min((x != y)::INT) AS distance
FROM cut
WHERE left(x, kept) = left(y, kept)
  AND (substr(x, kept + 2) IN (substr(y, kept + 1), substr(y, kept + 2))
       OR substr(x, kept + 1) = substr(y, kept + 2))
GROUP BY ALL
