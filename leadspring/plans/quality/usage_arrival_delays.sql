WITH delays AS (
    SELECT timezone('UTC', created_at)::DATE AS usage_date,
           (epoch_us(received_at) - epoch_us(created_at)) / 3600e6 AS hours
    FROM credit_usage
    WHERE created_at IS NOT NULL
)
SELECT usage_date, count(*) AS actions,
       count(*) FILTER (hours <= 1) / count(*) AS within_hour,
       count(*) FILTER (hours <= 24) / count(*) AS within_day,
       count(*) FILTER (hours <= 168) / count(*) AS within_week,
       max(hours) AS longest_hours
FROM delays
GROUP BY usage_date
