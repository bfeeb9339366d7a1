SELECT lookup, missing_id, count(*) AS transactions, min(stg_id) AS first_stg_id,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (SELECT 'property' AS lookup, property_id AS missing_id, stg_id, transaction_date
      FROM $typed_transactions ANTI JOIN $typed_listings USING (property_id)
      UNION ALL
      SELECT 'agent', agent_id, stg_id, transaction_date
      FROM $typed_transactions ANTI JOIN $typed_agents USING (agent_id))
WHERE missing_id IS NOT NULL
GROUP BY ALL
