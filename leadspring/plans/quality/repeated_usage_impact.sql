SELECT workspace_id, count(*) FILTER (copy_no > 1) AS surplus_rows,
       coalesce(sum(micro_credits), 0)::DOUBLE / 1e6 AS loaded_credits,
       coalesce(sum(micro_credits) FILTER (copy_no = 1), 0)::DOUBLE / 1e6 AS true_credits,
       loaded_credits > 60 AND true_credits <= 60 AS passes_by_repeats
FROM (SELECT *, row_number() OVER (PARTITION BY usage_id) AS copy_no FROM {{recent_usage}})
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
HAVING surplus_rows > 0
