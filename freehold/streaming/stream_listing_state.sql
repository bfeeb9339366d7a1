SELECT property_id, stg_id, if(price_local > 0, price_local, NULL) AS asking_price, status,
       min(load_date) OVER property AS first_seen, load_date AS last_seen, count(*) OVER property AS updates
FROM $typed_updates
WHERE property_id IS NOT NULL
WINDOW property AS (PARTITION BY property_id)
QUALIFY row_number() OVER (property ORDER BY load_date DESC, stg_id DESC) = 1
