-- Deals of homes with a city and a size.
SELECT deal.*, city, bedrooms, sale_price_local / size_sqm AS price_per_sqm
FROM $valid_deals AS deal
JOIN $first_listings USING (property_id)
WHERE trim(city, ' ') <> '' AND size_sqm > 0
