SELECT city, currency_code, transaction_type, year_number, count(*) AS deals,
       quantile_cont(price_per_sqm, 0.1) AS p10, quantile_cont(price_per_sqm, 0.5) AS p50,
       quantile_cont(price_per_sqm, 0.9) AS p90
FROM $priced_deals
GROUP BY ALL
