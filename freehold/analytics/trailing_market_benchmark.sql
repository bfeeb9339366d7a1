SELECT stg_id, price_per_sqm, count(*) OVER earlier AS peers, avg(price_per_sqm) OVER earlier AS peer_price_per_sqm
FROM $priced_deals
WHERE transaction_type = 'Sale' AND currency_code <> '' AND bedrooms IS NOT NULL
WINDOW earlier AS (PARTITION BY city, bedrooms, currency_code ORDER BY transaction_date
                   RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
