SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency_code,
       count(*) AS facts, count(*) FILTER (superseded) AS superseded_facts,
       sum(sale_price_local) AS total_value, coalesce(sum(sale_price_local) FILTER (superseded), 0) AS superseded_value
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, stg_id DESC) > 1 AS superseded
      FROM $screened_transactions
      WHERE reason IS NULL)
GROUP BY ALL
