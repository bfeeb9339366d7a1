-- Each day that transactions name, described like a day of the calendar.
WITH days AS (SELECT transaction_date AS full_date, count(*) AS staged_rows FROM $typed_transactions GROUP BY ALL)
SELECT full_date AS transaction_date, * FROM $described_days
