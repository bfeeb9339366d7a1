-- Every staged listing with typed values, and its delivered text as the struct raw.
SELECT stg_id, load_date, source_file, staged AS raw, city, amenities,
       try_cast(regexp_extract(COLUMNS(['property_id', 'agent_id']), '^ *([0-9]{1,18}) *\z', 1) AS BIGINT),
       try_cast(regexp_extract(COLUMNS(['bedrooms', 'bathrooms', 'floor_number', 'year_built']),
                               '^ *([+-]?[0-9]{1,18}) *\z', 1) AS BIGINT),
       nullif(nullif(try_cast(regexp_extract(COLUMNS(['price_local', 'size_sqm']),
                                             '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1)
                              AS DOUBLE), 'inf'), '-inf'),
       try_strptime(regexp_extract(regexp_replace(replace(listing_date, '/', '-'), '^ *0000', ''),
                                   '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) *\z', 1), '%Y-%m-%d')::DATE AS listing_date,
       CASE WHEN regexp_matches(listing_date, '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}') AND listing_date[:4] <> '0000'
            THEN try_cast(concat_ws('-', listing_date[1:4], listing_date[6:7], listing_date[9:10]) AS DATE)
       END AS positional_date,
       trim(currency_code, ' ') AS currency_code,
       trim(country_code, ' ') AS country_code,
       CASE upper(trim(property_type, ' '))
           WHEN 'APARTMNT' THEN 'Apartment'
           WHEN 'VLLA' THEN 'Villa'
           WHEN 'AVAILBLE' THEN 'Apartment'
           ELSE trim(property_type, ' ')
       END AS property_type,
       CASE upper(trim(status, ' '))
           WHEN 'SOLD' THEN 'Sold'
           WHEN 'AVAILBLE' THEN 'Available'
           ELSE trim(status, ' ')
       END AS status,
       list_sort(list_distinct([lower(trim(entry, ' ')) FOR entry IN string_split(coalesce(amenities, ''), '|')
                                IF trim(entry, ' ') <> ''])) AS amenity_set,
       make_timestamp(epoch_us(load_date))::DATE AS load_day
FROM stg_listings AS staged
