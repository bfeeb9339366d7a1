WITH stg_listings AS MATERIALIZED (SELECT *, now() AS load_date FROM $stage_listings),
     stg_transactions AS MATERIALIZED (SELECT *, now() AS load_date FROM $stage_transactions),
     stg_agents AS MATERIALIZED (SELECT *, now() AS load_date FROM $stage_agents)
SELECT fact_id, transaction_id, property_key, agent_key, date_key, listing_date_key, location_key, currency_key,
       sale.currency_code, sale_price_local, size_sqm, effective_date, rate_to_usd,
       sale_price_local / rate_to_usd AS sale_price_usd,
       if(size_sqm = 0, 0 * rate_to_usd, sale_price_usd / size_sqm) AS price_per_sqm_usd
FROM $fact_sales AS sale
ASOF LEFT JOIN $load_rates AS rate
  ON rate.currency_code = upper(sale.currency_code) AND strptime(date_key::VARCHAR, '%Y%m%d')::DATE >= effective_date
