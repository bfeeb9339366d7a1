WITH homes AS MATERIALIZED (
    SELECT property_id, city, country_code, bedrooms, floor(size_sqm) AS size, listing_date
    FROM $first_listings
    WHERE trim(city, ' ') <> '' AND country_code <> '' AND bedrooms IS NOT NULL AND size_sqm > 0
),
sales AS MATERIALIZED (
    SELECT homes.*, stg_id, sale_price_local, transaction_date
    FROM $valid_deals
    JOIN homes USING (property_id)
    WHERE transaction_type = 'Sale'
)
SELECT home.property_id,
       row_number() OVER (PARTITION BY home.property_id
                          ORDER BY abs(home.size - sale.size), transaction_date DESC, stg_id)::INTEGER
           AS comparable_rank,
       stg_id AS sale_stg_id, sale_price_local AS sale_price, abs(home.size - sale.size) AS size_gap
FROM homes AS home
JOIN sales AS sale USING (city, country_code, bedrooms)
WHERE home.property_id <> sale.property_id AND home.listing_date - transaction_date BETWEEN 1 AND 365
QUALIFY comparable_rank <= 3
