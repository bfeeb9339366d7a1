WITH held AS MATERIALIZED (FROM $valid_deals WHERE property_id IS NOT NULL AND currency_code <> ''),
purchases AS (
    SELECT property_id, currency_code, transaction_date, arg_max(sale_price_local, stg_id) AS purchase_price
    FROM held
    WHERE transaction_type = 'Sale'
    GROUP BY ALL
)
SELECT currency_code, year_number, count(*) AS rentals, count(purchase_price) AS with_purchase,
       median(sale_price_local / purchase_price) AS median_yield
FROM held
ASOF LEFT JOIN purchases USING (property_id, currency_code, transaction_date)
WHERE transaction_type = 'Rent'
GROUP BY ALL
