SELECT staged.* REPLACE (typed.property_id AS property_id, typed.size_sqm AS size_sqm,
                         typed.bedrooms::SMALLINT AS bedrooms, typed.bathrooms::SMALLINT AS bathrooms,
                         typed.floor_number::SMALLINT AS floor_number, typed.year_built::SMALLINT AS year_built,
                         positional_date AS listing_date)
FROM stg_listings AS staged
JOIN $typed_listings AS typed USING (stg_id)
WHERE stg_id NOT IN (SELECT stg_id FROM $check_strict_casts WHERE table_name = 'stg_listings')
