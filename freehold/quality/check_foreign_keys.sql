WITH tested AS (
    SELECT unnest([
        {'foreign_key': 'property', 'value': sale.property_id::VARCHAR, 'found': home.stg_id IS NOT NULL},
        {'foreign_key': 'agent', 'value': sale.agent_id::VARCHAR,
         'found': sale.agent_id IN (SELECT agent_id FROM $typed_agents)},
        {'foreign_key': 'date', 'value': transaction_date::VARCHAR,
         'found': year(transaction_date) BETWEEN 2020 AND 2026},
        {'foreign_key': 'listing_date', 'value': listing_date::VARCHAR,
         'found': year(listing_date) BETWEEN 2020 AND 2026},
        {'foreign_key': 'currency', 'value': nullif(upper(sale.currency_code), ''),
         'found': upper(sale.currency_code) IN (SELECT currency_code FROM currency_names)},
        {'foreign_key': 'location',
         'value': if(trim(home.city, ' ') <> '' AND sale.country_code <> '',
                     to_json([home.city, sale.country_code])::VARCHAR, NULL),
         'found': location_key IS NOT NULL}], recursive := true)
    FROM $typed_transactions AS sale
    LEFT JOIN $first_listings AS home ON home.property_id = sale.property_id
    LEFT JOIN $dim_location AS place ON place.city = home.city AND place.country_code = sale.country_code
)
SELECT foreign_key, count(*) - count(value) AS rows_null, count(value) FILTER (found) AS rows_matched,
       count(value) FILTER (found IS NOT TRUE) AS rows_missing,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS distinct_missing
FROM tested
GROUP BY ALL
