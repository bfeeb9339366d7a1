WITH RECURSIVE pairs AS MATERIALIZED $relisted_properties,
links AS MATERIALIZED (
    SELECT unnest([property_id_a, property_id_b]) AS a, unnest([property_id_b, property_id_a]) AS b FROM pairs
),
reached (property_id, other) AS (
    SELECT property_id, property_id FROM $first_listings
    UNION
    SELECT property_id, b FROM reached JOIN links ON a = other
)
SELECT property_id, min(other) AS dwelling_id, count(*) AS dwelling_size FROM reached GROUP BY ALL
