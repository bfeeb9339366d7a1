SELECT agent_id, count(DISTINCT stg_id) AS staged_rows, min(agent_key) AS agent_key
FROM $typed_transactions
LEFT JOIN $dim_agent USING (agent_id)
GROUP BY ALL
