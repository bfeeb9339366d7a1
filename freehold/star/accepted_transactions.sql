-- The values of the fact, identified by stg_id. The price per square metre is worked out in whole numbers.
SELECT stg_id, property_key, agent_key,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
       strftime(listing_date, '%Y%m%d')::INTEGER AS listing_date_key,
       location_key, property_id, transaction_id, agent_id, sale_price_local, commission_pct, commission_amount,
       (transaction_date - listing_date)::INTEGER AS days_on_market, size_sqm,
       if(size_sqm = 0, 0, sign(size_sqm) * ((200 * price + area) // (2 * area)) / 100)::DOUBLE AS price_per_sqm_local,
       transaction_type, payment_method, buyer_nationality, country_code, currency_code
FROM (SELECT *,
             (sale_price_local::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS price,
             (abs(size_sqm)::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS area
      FROM $screened_transactions
      WHERE reason IS NULL)
