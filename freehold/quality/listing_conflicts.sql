WITH fields AS (
    SELECT stg_id, property_id, column_name, value
    FROM $staged_cells
    JOIN $typed_listings USING (stg_id)
    WHERE table_name = 'stg_listings' AND column_name <> 'property_id' AND property_id IS NOT NULL
),
copies AS (
    SELECT stg_id, property_id, list(value ORDER BY column_name) AS content,
           count(*) FILTER (column_name IN ('city', 'size_sqm') AND trim(value, ' ') <> '') = 2 AS complete
    FROM fields
    GROUP BY ALL
),
differing AS (SELECT property_id, column_name FROM fields GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
SELECT property_id, count(*) AS copies, count(DISTINCT content) AS versions,
       coalesce((SELECT string_agg(column_name, ',' ORDER BY column_name)
                 FROM differing WHERE differing.property_id = copies.property_id), '') AS differing_columns,
       NOT arg_min(complete, stg_id) AND bool_or(complete) AS recoverable
FROM copies
GROUP BY property_id
HAVING count(*) > 1
