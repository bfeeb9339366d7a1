WITH offers AS (
    SELECT property_id, load_date, phase, stg_id, if(price_local > 0, price_local, NULL) AS asking_price, status
    FROM (SELECT 0 AS phase, * FROM $typed_listings UNION ALL BY NAME SELECT 1 AS phase, * FROM $typed_updates)
    WHERE property_id IS NOT NULL
),
openings AS (
    FROM offers
    QUALIFY struct_pack(asking_price, status) IS DISTINCT FROM
            lag(struct_pack(asking_price, status)) OVER (PARTITION BY property_id ORDER BY load_date, phase, stg_id)
)
SELECT property_id, (row_number() OVER history)::INTEGER AS version_no, asking_price, status,
       load_date AS valid_from, lead(load_date) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY property_id ORDER BY load_date, phase, stg_id)
