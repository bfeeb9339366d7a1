WITH readings AS (
    SELECT 'stg_listings' AS table_name, stg_id, unnest([
        ('property_id', 'id', property_id IS NOT NULL),
        ('size_sqm', 'number', size_sqm IS NOT NULL),
        ('bedrooms', 'tinyint', bedrooms BETWEEN 0 AND 255),
        ('bathrooms', 'tinyint', bathrooms BETWEEN 0 AND 255),
        ('floor_number', 'smallint', floor_number BETWEEN -32768 AND 32767),
        ('year_built', 'smallint', year_built BETWEEN -32768 AND 32767),
        ('listing_date', 'date', positional_date IS NOT NULL)]) AS reading
    FROM $typed_listings
    UNION ALL
    SELECT 'stg_agents', stg_id, unnest([
        ('agent_id', 'id', agent_id IS NOT NULL),
        ('hire_date', 'date', hire_date IS NOT NULL),
        ('experience_years', 'tinyint', experience_years BETWEEN 0 AND 255)])
    FROM $typed_agents
    UNION ALL
    SELECT 'stg_transactions', stg_id, unnest([
        ('transaction_id', 'id', transaction_id IS NOT NULL),
        ('property_id', 'id', property_id IS NOT NULL),
        ('agent_id', 'id', agent_id IS NOT NULL)])
    FROM $typed_transactions
)
SELECT table_name, stg_id, column_name, value AS raw_value, reading[2] AS expected
FROM readings
JOIN $staged_cells USING (table_name, stg_id)
WHERE column_name = reading[1] AND value IS NOT NULL AND reading[3] IS NOT TRUE
