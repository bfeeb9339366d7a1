SELECT country_code, transaction_type, (date_key // 10000)::SMALLINT AS year_number, count(*) AS facts,
       min(date_key) AS min_date_key, max(date_key) AS max_date_key, sum(sale_price_local) AS total_value
FROM $fact_sales
GROUP BY ALL
