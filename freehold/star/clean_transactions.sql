SELECT stg_id, transaction_id, property_id, agent_id, transaction_type, sale_price_local,
       left(currency_code, 3) AS currency_code, commission_pct, commission_amount, transaction_date,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key, buyer_nationality, payment_method, country_code,
       (sale_price_local > 0 AND commission_pct > 0 AND transaction_date IS NOT NULL) IS TRUE AS is_valid
FROM $typed_transactions
WHERE stg_id IN (SELECT stg_id FROM stg_transactions
                 WHERE transaction_id IS NOT NULL AND property_id IS NOT NULL AND trim(transaction_date, ' ') <> '')
