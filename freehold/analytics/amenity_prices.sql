WITH homes AS MATERIALIZED (
    SELECT currency_code, amenity_set, price_local / size_sqm AS per_sqm
    FROM $first_listings
    WHERE price_local > 0 AND size_sqm > 0 AND currency_code <> ''
)
SELECT currency_code, amenity, count(*) FILTER (amenity IN amenity_set) AS listings,
       listings / count(*) AS listing_share,
       avg(per_sqm) FILTER (amenity IN amenity_set) AS avg_with,
       avg(per_sqm) FILTER (amenity NOT IN amenity_set) AS avg_without
FROM (SELECT DISTINCT currency_code, unnest(amenity_set) AS amenity FROM homes)
JOIN homes USING (currency_code)
GROUP BY currency_code, amenity
