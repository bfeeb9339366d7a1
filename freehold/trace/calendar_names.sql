SELECT transaction_date, staged_rows, day_name, month_name, quarter_name
FROM $transaction_days
