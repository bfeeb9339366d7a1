SELECT transaction_date, country_code, count(*) AS deals, count(*) - count(rate_to_usd) AS unconverted_deals,
       sum(sale_price_usd) AS value_usd
FROM $deals_in_usd
GROUP BY ALL
