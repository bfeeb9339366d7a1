SELECT grouping(region, year_number, property_type)::INTEGER AS slice_level, region, year_number, property_type,
       count(*) AS total_transactions, count(DISTINCT property_id) AS properties, count(DISTINCT agent_id) AS agents,
       sum(sale_price_usd) AS total_value_usd, avg(days_on_market) AS mean_days_on_market
FROM $described_facts
JOIN $fact_sales_usd USING (fact_id)
GROUP BY CUBE (region, year_number, property_type)
HAVING count(*) > 0
