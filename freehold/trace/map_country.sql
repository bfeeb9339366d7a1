SELECT listing.country_code, count(*) AS staged_rows, coalesce(country_name, 'Unknown') AS result
FROM stg_listings AS listing
LEFT JOIN $countries AS country ON country.country_code = trim(listing.country_code, ' ')
GROUP BY ALL
