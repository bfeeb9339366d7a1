SELECT request, fact_id, transaction_id, transaction_date, transaction_type, country_code, city,
       property_id, property_type, agent_name, sale_price_local, currency_code
FROM (SELECT *,
             unnest([if(country_code = 'UAE', 'country', NULL),
                     if(transaction_type = 'Rent', 'type', NULL),
                     if(year_number = 2024 AND quarter_name = 'Q4', 'period', NULL),
                     if(agent_id = 1000, 'agent', NULL),
                     if(property_id = first_property, 'property', NULL),
                     if(country_code = 'EG' AND transaction_type = 'Sale' AND year_number = 2025, 'combined', NULL)])
                 AS request
      FROM (SELECT *, min(property_id) OVER () AS first_property FROM $described_facts))
WHERE request IS NOT NULL
