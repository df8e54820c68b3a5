WITH RECURSIVE details AS (
    SELECT account_id, 'mail' AS kind, lower(trim(email, ' ')) AS detail
    FROM accounts
    WHERE detail != ''
    UNION
    SELECT account_id, 'tel', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM accounts
    WHERE trim(digits, '0') != ''
), links AS (
    SELECT DISTINCT a.account_id, b.account_id AS other
    FROM details AS a JOIN details AS b USING (kind, detail)
    WHERE a.account_id != b.account_id
), persons(account_id, person_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM accounts WHERE account_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.person_id)
    FROM persons AS changed
    JOIN links USING (account_id)
    JOIN recurring.persons AS known ON known.account_id = other
    WHERE changed.person_id < known.person_id
    GROUP BY other
)
SELECT account_id, person_id, count(*) OVER person AS person_accounts,
       bool_or(EXISTS (FROM sent_leads WHERE account_id = persons.account_id)) OVER person
           AS person_sent
FROM persons
WINDOW person AS (PARTITION BY person_id)
