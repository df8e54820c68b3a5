WITH batches AS (
    SELECT timezone('UTC', min(posted_at))::DATE AS run_date,
           count(*) FILTER (http_status BETWEEN 200 AND 299) > 0 AS accepted,
           count(*) FILTER (http_status BETWEEN 200 AND 299 AND attempt = 1) > 0 AS at_once,
           EXISTS (FROM sent_leads WHERE batch_id = posts.batch_id) AS recorded,
           max(strlen(body)) AS body_bytes
    FROM webhook_posts AS posts
    GROUP BY batch_id
)
SELECT run_date, count(*) AS batches, count(*) FILTER (at_once) AS first_try,
       count(*) FILTER (accepted AND NOT at_once) AS after_retry,
       count(*) FILTER (NOT accepted) AS failed,
       count(*) FILTER (accepted AND NOT recorded) AS unrecorded,
       max(body_bytes) AS max_body_bytes
FROM batches
GROUP BY run_date
