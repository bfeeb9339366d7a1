WITH applied AS (
    SELECT *, [phase, if(phase = 0, property_id, stg_id)] AS turn,
           struct_pack(property_type, city, country_code, size_sqm,
                       bedrooms := bedrooms::SMALLINT, bathrooms := bathrooms::SMALLINT,
                       floor_number := floor_number::SMALLINT, year_built := year_built::SMALLINT, amenities,
                       listing_date := coalesce(positional_date, DATE '1900-01-01'), status) AS content
    FROM (SELECT 0 AS phase, * FROM $screened_listings WHERE reason IS NULL
          UNION ALL BY NAME
          SELECT 1 AS phase, * FROM $typed_updates WHERE fault IS NULL)
),
changes AS (
    FROM applied QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY property_id ORDER BY turn)
)
SELECT row_number() OVER (ORDER BY min(turn)) AS property_key, property_id, unnest(last(content ORDER BY turn)),
       first(load_date ORDER BY turn) AS dwh_insert_date, last(load_date ORDER BY turn) AS dwh_update_date
FROM changes
GROUP BY property_id
