-- Homes listed within the calendar, with the day of their first deal since.
SELECT home.property_id, city, home.country_code, listing_date, min(transaction_date) AS closed_on
FROM $first_listings AS home
LEFT JOIN $valid_deals AS deal ON deal.property_id = home.property_id AND transaction_date >= listing_date
WHERE year(listing_date) BETWEEN 2020 AND 2026
GROUP BY ALL
