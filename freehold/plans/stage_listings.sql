SELECT row_number() OVER (ORDER BY file_name, line_no) AS stg_id, file_name AS source_file,
       fields[1] AS property_id, fields[2] AS property_type, fields[3] AS city, fields[4] AS country_code,
       fields[5] AS currency_code, fields[6] AS price_local, fields[7] AS size_sqm, fields[8] AS bedrooms,
       fields[9] AS bathrooms, fields[10] AS floor_number, fields[11] AS year_built, fields[12] AS amenities,
       fields[13] AS listing_date, fields[14] AS status, fields[15] AS agent_id
FROM $screened_lines
WHERE feed = 'listings' AND outcome = 'staged'
