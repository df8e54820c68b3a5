WITH labelled AS (
    SELECT workspace_id, account_id, micro_credits, coalesce(prefix, 'other') AS prefix
    FROM {{recent_usage}} LEFT JOIN {{named_capabilities}} USING (capability)
    WHERE workspace_id IS NOT NULL AND account_id IS NOT NULL
), cells AS (
    SELECT workspace_id, account_id, coalesce(prefix, 'user') AS part,
           sum(micro_credits)::DOUBLE / 1e6 AS spent, count(*) AS used
    FROM labelled
    GROUP BY workspace_id, account_id, ROLLUP (prefix)
)
PIVOT cells
ON part IN ('user', 'edit', 'i2v', 'outpaint', 'generate', 'removeobj', 'removebg', 'upscale',
            't2v', 'vectorize', 'other')
USING first(spent) AS credits, first(used) AS actions
GROUP BY workspace_id, account_id
