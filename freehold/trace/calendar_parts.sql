SELECT transaction_date, staged_rows, day_of_week, day_of_month, day_of_year, month_number, quarter_number, year_number
FROM $transaction_days
