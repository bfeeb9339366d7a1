SELECT row_number() OVER (ORDER BY stg_id) AS fact_id, * EXCLUDE (stg_id) FROM $accepted_transactions
