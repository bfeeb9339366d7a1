SELECT row_number() OVER (ORDER BY property_id) AS property_key,
       property_id, property_type, city, country_code, size_sqm,
       bedrooms::SMALLINT AS bedrooms, bathrooms::SMALLINT AS bathrooms,
       floor_number::SMALLINT AS floor_number, year_built::SMALLINT AS year_built,
       amenities, coalesce(positional_date, DATE '1900-01-01') AS listing_date, status, true AS is_active
FROM $screened_listings
WHERE reason IS NULL
