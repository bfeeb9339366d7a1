SELECT fact_id, transaction_id, date_key, sale.currency_code, sale_price_local,
       currency_key, effective_date, rate_to_usd,
       sale_price_local / rate_to_usd AS sale_price_usd,
       if(size_sqm = 0, 0 * rate_to_usd, sale_price_usd / size_sqm) AS price_per_sqm_usd
FROM $fact_sales AS sale
ASOF LEFT JOIN $dim_currency AS rate
  ON rate.currency_code = upper(sale.currency_code) AND strptime(date_key::VARCHAR, '%Y%m%d')::DATE >= effective_date
