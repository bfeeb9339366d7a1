-- Phase 0 is the first run. Phases 1 and 2 are the listing updates and the landed files of the second.
WITH runs (phase, run_time) AS (
    VALUES (0, TIMESTAMPTZ '2026-01-01 02:00:00+00'),
           (1, TIMESTAMPTZ '2026-07-01 02:00:00+00'),
           (2, TIMESTAMPTZ '2026-07-01 02:00:00+00')
),
listings AS MATERIALIZED (
    SELECT * REPLACE (coalesce(positional_date, DATE '1900-01-01') AS listing_date)
    FROM (SELECT 1 AS phase, * EXCLUDE (raw) FROM $typed_updates
          UNION ALL BY NAME
          (WITH stg_listings AS (SELECT *, now() AS load_date FROM $stage_listings)
           SELECT 2 AS phase, * EXCLUDE (raw) FROM $checked_listings))
),
versions AS (
    SELECT property_id, run_time, [phase, stg_id] AS turn,
           struct_pack(property_type, city, country_code, size_sqm, bedrooms, bathrooms, floor_number, year_built,
                       amenities, listing_date, status) AS content
    FROM (SELECT 0 AS phase, property_key AS stg_id, * FROM $dim_property
          UNION ALL BY NAME
          FROM listings WHERE fault IS NULL)
    JOIN runs USING (phase)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY property_id ORDER BY turn)
),
properties AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY min(turn)) AS property_key, property_id, unnest(last(content ORDER BY turn)),
           min(run_time) AS property_inserted, max(run_time) AS property_updated
    FROM versions
    GROUP BY property_id
),
first_agents AS MATERIALIZED (FROM $dim_agent),
agents AS MATERIALIZED (
    SELECT coalesce(min(agent_key),
                    (SELECT count(*) FROM first_agents)
                    + row_number() OVER (PARTITION BY min(phase) ORDER BY min(stg_id))) AS agent_key,
           agent_id, last(agency ORDER BY phase, stg_id) AS agency, min(run_time) AS agent_inserted
    FROM (SELECT 0 AS phase, -agent_key AS stg_id, agent_key, agent_id, agency FROM first_agents
          UNION ALL BY NAME
          (WITH stg_agents AS (FROM $stage_agents)
           SELECT 2 AS phase, stg_id, agent_id, agency FROM $typed_agents
           WHERE agent_id IS NOT NULL AND agent_name IS NOT NULL AND (raw.hire_date IS NULL OR hire_date IS NOT NULL)
             AND (raw.experience_years IS NULL OR experience_years BETWEEN 0 AND 255)))
    JOIN runs USING (phase)
    GROUP BY agent_id
),
locations AS (
    SELECT row_number() OVER (ORDER BY min([phase, stg_id])) AS location_key, city, country_code
    FROM (SELECT 0 AS phase, location_key AS stg_id, city, country_code FROM $dim_location
          UNION ALL
          SELECT phase, stg_id, city, country_code FROM listings WHERE trim(city, ' ') <> '' AND country_code NOT NULL)
    GROUP BY city, country_code
),
first_facts AS MATERIALIZED (SELECT 0 AS phase, * FROM $fact_sales),
later_facts AS (
    WITH stg_transactions AS (SELECT *, now() AS load_date FROM $stage_transactions)
    SELECT 2 AS phase, (SELECT count(*) FROM first_facts) + row_number() OVER (ORDER BY stg_id) AS fact_id,
           transaction_id, property_id, agent_id, property_key, agent_key, location_key, sale_price_local, size_sqm,
           strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
           strftime(listing_date, '%Y%m%d')::INTEGER AS listing_date_key,
           (transaction_date - listing_date)::INTEGER AS days_on_market
    FROM $valid_deals AS deal
    JOIN properties USING (property_id)
    JOIN agents USING (agent_id)
    JOIN locations ON locations.city = properties.city AND locations.country_code = deal.country_code
    WHERE transaction_id IS NOT NULL AND year(listing_date) BETWEEN 2020 AND 2026
)
SELECT fact_id, transaction_id, fact.property_id, fact.agent_id, property_key, agent_key, location_key, date_key,
       listing_date_key, sale_price_local, fact.size_sqm, days_on_market, run_time AS dwh_insert_date,
       status, property_inserted, property_updated, agency, agent_inserted
FROM (FROM first_facts UNION ALL BY NAME FROM later_facts) AS fact
JOIN runs USING (phase)
JOIN properties USING (property_key)
JOIN agents USING (agent_key)
