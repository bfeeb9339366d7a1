SELECT row_number() OVER (ORDER BY city, country_code) AS location_key, city, country_code,
       coalesce(country_name, 'Unknown') AS country_name, coalesce(region, 'Unknown') AS region
FROM (SELECT DISTINCT city, trim(country_code, ' ') AS country_code
      FROM stg_listings
      WHERE trim(city, ' ') <> '' AND country_code IS NOT NULL)
LEFT JOIN $countries USING (country_code)
