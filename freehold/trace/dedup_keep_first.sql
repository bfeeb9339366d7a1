SELECT property_id, stg_id, load_date, source_file, property_type, city, country_code, currency_code,
       if(price_local > 0, price_local, NULL) AS asking_price, if(size_sqm > 0, size_sqm, NULL) AS size_sqm,
       bedrooms, bathrooms, floor_number, year_built, amenities, listing_date, status, agent_id
FROM $first_listings
