SELECT stg_id, 'property' AS lookup FROM $typed_transactions ANTI JOIN $dim_property USING (property_id)
UNION ALL
SELECT stg_id, 'agent' FROM $typed_transactions ANTI JOIN $dim_agent USING (agent_id)
UNION ALL
SELECT stg_id, 'date' FROM $typed_transactions WHERE (year(transaction_date) BETWEEN 2020 AND 2026) IS NOT TRUE
UNION ALL
SELECT stg_id, 'location' FROM stg_transactions
WHERE stg_id NOT IN (SELECT stg_id FROM $join_listings JOIN $dim_location USING (city, country_code))
