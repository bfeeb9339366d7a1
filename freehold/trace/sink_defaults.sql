WITH gaps AS (
    SELECT 'dim_property' AS table_name, stg_id,
           unnest([if(raw.listing_date IS NULL, 'listing_date', NULL), 'is_active',
                   'dwh_insert_date', 'dwh_update_date']) AS column_name
    FROM $screened_listings
    WHERE reason IS NULL
    UNION ALL
    SELECT 'dim_agent', stg_id,
           unnest([if(raw.phone IS NULL, 'phone', NULL), if(raw.hire_date IS NULL, 'hire_date', NULL),
                   if(raw.active IS NULL, 'active', NULL), 'dwh_insert_date', 'dwh_update_date'])
    FROM $screened_agents
    WHERE reason IS NULL
)
FROM gaps
JOIN (VALUES ('listing_date', '1900-01-01'), ('hire_date', '1900-01-01'), ('phone', ''), ('active', 'true'),
             ('is_active', 'true'), ('dwh_insert_date', '2026-01-01 00:00:00'),
             ('dwh_update_date', '2026-01-01 00:00:00')) AS defaults (column_name, stored_value) USING (column_name)
