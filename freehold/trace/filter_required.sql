SELECT * FROM stg_transactions
WHERE transaction_id IS NOT NULL AND property_id IS NOT NULL AND trim(transaction_date, ' ') <> ''
