WITH homes AS MATERIALIZED (
    SELECT property_id, lower(trim(city, ' ')) AS town, lower(country_code) AS country,
           bedrooms, bathrooms, floor_number, year_built, amenity_set, floor(size_sqm) AS size, listing_date
    FROM $first_listings
    WHERE town <> '' AND country <> '' AND len(amenity_set) > 0 AND size_sqm > 0
)
SELECT a.property_id AS property_id_a, b.property_id AS property_id_b,
       abs(a.listing_date - b.listing_date)::INTEGER AS days_apart
FROM homes AS a
JOIN homes AS b USING (town, country, bedrooms, bathrooms, floor_number, year_built, amenity_set)
WHERE a.property_id < b.property_id AND abs(a.size - b.size) <= 2 AND days_apart <= 90
