-- The listing that arrived first for each property id.
SELECT * FROM $typed_listings
WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY stg_id) = 1
