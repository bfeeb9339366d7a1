SELECT transaction_date, staged_rows, if(year_number BETWEEN 2020 AND 2026, date_key, NULL) AS date_key
FROM $transaction_days
