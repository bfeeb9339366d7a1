SELECT row_number() OVER (ORDER BY stg_id) AS fact_id, stg_id, source_file
FROM $screened_transactions
WHERE reason IS NULL
