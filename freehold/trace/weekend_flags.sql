SELECT transaction_date, staged_rows, is_weekend, is_weekday
FROM $transaction_days
