WITH objects AS (
    SELECT DISTINCT line_id,
           CASE WHEN json_valid(raw_line)
                THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS doc
    FROM usage_feed
), texts AS (
    SELECT line_id, doc,
           coalesce(doc ->> '$.usage_id.value', doc ->> '$.usage_id') AS id_text,
           coalesce(doc ->> '$.micro_credits.value', doc ->> '$.micro_credits') AS cost_text,
           coalesce(doc ->> '$.created_at.value', doc ->> '$.created_at') AS time_text
    FROM objects
), checked AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+')
                THEN try_cast(id_text AS BIGINT) END AS usage_id,
           doc ->> 'workspace_id' AS workspace_id,
           doc ->> 'account_id' AS account_id,
           doc ->> 'capability' AS capability,
           CASE WHEN regexp_full_match(cost_text, '[+-]?[0-9]+')
                THEN try_cast(cost_text AS BIGINT) END AS micro_credits,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS created_at,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN usage_id IS NULL THEN 'bad_id'
                WHEN cost_text IS NOT NULL AND micro_credits IS NULL THEN 'bad_credits'
                WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM texts
)
SELECT line_id, status, * EXCLUDE (line_id, status) FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status != 'ok'
