SELECT DISTINCT line_id, received_at, status, raw_line
FROM usage_feed JOIN {{usage_feed_normalize}} USING (line_id)
WHERE status != 'ok'
