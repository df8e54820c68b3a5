WITH readable AS (
    SELECT DISTINCT post_id, batch_id, posted_at, http_status,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM webhook_posts
)
SELECT * EXCLUDE (items), coalesce(http_status BETWEEN 200 AND 299, false) AS accepted,
       generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
FROM readable
WHERE len(list_filter(items, lambda entry: json_type(entry) IS DISTINCT FROM 'OBJECT')) = 0
