SELECT timezone('UTC', created_at)::DATE AS usage_date, count(*) AS actions,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS credits
FROM credit_usage
GROUP BY ALL
