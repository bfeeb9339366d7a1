SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency_code, count(*) AS deals,
       sum(sale_price_local) AS total_value, max(sale_price_local) AS max_price
FROM $merge_transaction_corrections
GROUP BY ALL
