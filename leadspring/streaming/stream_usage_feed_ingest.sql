SELECT time_bucket(INTERVAL 1 HOUR, received_at, 'UTC') AS hour_start,
       count(*) FILTER (status = 'ok') AS good_lines, count(*) FILTER (status != 'ok') AS bad_lines,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
FROM {{usage_feed_normalize}}
JOIN (SELECT DISTINCT line_id, received_at FROM usage_feed) USING (line_id)
GROUP BY hour_start
