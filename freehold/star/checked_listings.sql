-- Each listing with the first fault of its own fields.
SELECT *,
       CASE
           WHEN property_id IS NULL THEN 'missing_id'
           WHEN coalesce(trim(city, ' '), '') = '' THEN 'missing_city'
           WHEN coalesce(trim(raw.size_sqm, ' '), '') = '' THEN 'missing_size'
           WHEN property_type IS NULL OR country_code IS NULL THEN 'missing_required'
           WHEN size_sqm IS NULL
             OR raw.bedrooms IS NOT NULL AND (bedrooms BETWEEN 0 AND 255) IS NOT TRUE
             OR raw.bathrooms IS NOT NULL AND (bathrooms BETWEEN 0 AND 255) IS NOT TRUE
             OR raw.floor_number IS NOT NULL AND (floor_number BETWEEN -32768 AND 32767) IS NOT TRUE
             OR raw.year_built IS NOT NULL AND (year_built BETWEEN -32768 AND 32767) IS NOT TRUE THEN 'malformed_number'
           WHEN raw.listing_date IS NOT NULL AND positional_date IS NULL THEN 'malformed_date'
       END AS fault
FROM $typed_listings
