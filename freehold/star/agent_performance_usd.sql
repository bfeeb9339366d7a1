SELECT agent_id, count(*) AS total_deals, count(*) - count(rate_to_usd) AS unconverted_deals,
       sum(sale_price_usd) AS total_value_usd, avg(sale_price_usd) AS avg_deal_value_usd,
       sum(commission_amount / rate_to_usd) AS total_commission_usd
FROM $deals_in_usd
WHERE agent_id IS NOT NULL
GROUP BY ALL
