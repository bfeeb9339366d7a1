SELECT month_start, upper(currency_code) AS currency_code, count(*) AS deals,
       count(*) - count(age) AS unconverted_deals, count(*) FILTER (age > 4) AS stale_deals,
       sum(sale_price_usd) FILTER (age > 4) AS stale_value_usd, max(age)::INTEGER AS oldest_rate_days
FROM (SELECT *, transaction_date - effective_date AS age FROM $deals_in_usd)
GROUP BY ALL
