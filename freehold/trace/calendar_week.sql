SELECT transaction_date, staged_rows, week_of_year, full_date - dayofweek(full_date)::INTEGER AS week_start
FROM $transaction_days
