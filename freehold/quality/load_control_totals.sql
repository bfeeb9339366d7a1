SELECT source_file, currency_code,
       count(*) AS rows_staged, count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
       coalesce(sum(sale_price_local), 0) AS value_staged,
       coalesce(sum(sale_price_local) FILTER (reason IS NULL), 0) AS value_loaded,
       coalesce(sum(sale_price_local) FILTER (reason IS NOT NULL), 0) AS value_rejected
FROM $screened_transactions
GROUP BY ALL
