-- Each transaction with its dimension keys and the reason that keeps it out of the fact, if any.
SELECT sale.*, home.property_key, home.size_sqm, agent.agent_key, place.location_key, listing.listing_date,
       CASE
           WHEN sale.transaction_id IS NULL OR sale.property_id IS NULL THEN 'missing_id'
           WHEN listing.stg_id IS NULL THEN 'orphan'
           WHEN (sale_price_local > 0) IS NOT TRUE THEN 'invalid_price'
           WHEN (commission_pct > 0) IS NOT TRUE THEN 'invalid_commission'
           WHEN transaction_date IS NULL THEN 'invalid_date'
           WHEN property_key IS NULL THEN 'rejected_property'
           WHEN agent_key IS NULL THEN 'unknown_agent'
           WHEN year(transaction_date) NOT BETWEEN 2020 AND 2026 THEN 'date_out_of_range'
           WHEN location_key IS NULL THEN 'unknown_location'
           WHEN (year(listing.listing_date) BETWEEN 2020 AND 2026) IS NOT TRUE THEN 'bad_listing_date'
       END AS reason
FROM $typed_transactions AS sale
LEFT JOIN $first_listings AS listing ON listing.property_id = sale.property_id
LEFT JOIN $dim_property AS home ON home.property_id = sale.property_id
LEFT JOIN (SELECT agent_id, min(agent_key) AS agent_key FROM $dim_agent GROUP BY ALL) AS agent
       ON agent.agent_id = sale.agent_id
LEFT JOIN $dim_location AS place ON place.city = home.city AND place.country_code = sale.country_code
