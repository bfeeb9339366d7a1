SELECT city, country_code, count(*) AS staged_rows, location_key
FROM $join_listings
LEFT JOIN $dim_location USING (city, country_code)
GROUP BY ALL
