SELECT workspace_id, account_id, capability,
       sum(micro_credits)::DOUBLE / 1e6 AS credits, count(*) AS actions
FROM {{recent_usage}} SEMI JOIN {{workspace_credit_totals}} USING (workspace_id)
GROUP BY ALL
