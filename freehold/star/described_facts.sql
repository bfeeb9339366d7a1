-- Each fact with the attributes of all its dimensions.
SELECT sale.*, property_type, bedrooms, bathrooms, year_built, status, place.city, country_name, region,
       agent_name, agency, specialization, country, experience_years,
       strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS transaction_date,
       year(transaction_date)::SMALLINT AS year_number,
       month(transaction_date)::SMALLINT AS month_number,
       monthname(transaction_date) AS month_name,
       'Q' || quarter(transaction_date) AS quarter_name,
       isodow(transaction_date) > 5 AS is_weekend
FROM $fact_sales AS sale
JOIN $dim_property USING (property_key)
JOIN $dim_agent USING (agent_key)
JOIN $dim_location AS place USING (location_key)
