-- Transactions with a positive price and commission, dated within the calendar.
SELECT *, year(transaction_date)::SMALLINT AS year_number, date_trunc('month', transaction_date)::DATE AS month_start
FROM $typed_transactions
WHERE sale_price_local > 0 AND commission_pct > 0 AND year(transaction_date) BETWEEN 2020 AND 2026
