SELECT transaction_date, staged_rows, date_key
FROM $transaction_days
