-- The later deliveries of listings, read and checked like staged listings.
WITH stg_listings AS (FROM listing_updates)
SELECT * FROM $checked_listings
