WITH sales AS (
    SELECT * FROM $valid_deals
    WHERE transaction_type = 'Sale' AND property_id IS NOT NULL AND transaction_id IS NOT NULL AND currency_code <> ''
    QUALIFY stg_id = max(stg_id) OVER (PARTITION BY transaction_id)
)
SELECT stg_id, property_id, currency_code,
       lag(transaction_date) OVER history AS previous_date, transaction_date AS sale_date,
       lag(sale_price_local) OVER history AS previous_price, sale_price_local AS sale_price,
       (sale_date - previous_date)::INTEGER AS holding_days, sale_price / previous_price AS price_ratio
FROM sales
WINDOW history AS (PARTITION BY property_id, currency_code ORDER BY transaction_date, stg_id)
QUALIFY previous_date IS NOT NULL
