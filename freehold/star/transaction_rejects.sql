SELECT stg_id, source_file, transaction_id, reason FROM $screened_transactions WHERE reason IS NOT NULL
