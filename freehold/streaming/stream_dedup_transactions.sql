SELECT DISTINCT * EXCLUDE (stg_id, load_date, source_file) FROM stg_transactions
