WITH members AS MATERIALIZED (SELECT property_id, property_key FROM $dim_property),
repairs AS MATERIALIZED (
    SELECT raw, property_id, (SELECT count(*) FROM members) + row_number() OVER (ORDER BY property_id) AS property_key
    FROM (FROM (SELECT 0 AS phase, * FROM $checked_listings UNION ALL BY NAME SELECT 1 AS phase, * FROM $typed_updates)
          WHERE fault IS NULL AND property_id NOT IN (SELECT property_id FROM members)
          QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY phase, stg_id) = 1)
),
-- The listings as if each repair had come before all others.
reordered AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY phase, stg_id) AS stg_id)
    FROM (SELECT 0 AS phase, unnest(raw) FROM repairs UNION ALL BY NAME SELECT 1 AS phase, * FROM stg_listings)
),
retried AS MATERIALIZED (
    WITH stg_listings AS (FROM reordered)
    SELECT stg_id, reason FROM $transaction_rejects
    UNION ALL BY NAME
    SELECT stg_id, row_number() OVER (ORDER BY stg_id) AS turn, property_id, days_on_market, price_per_sqm_local
    FROM $accepted_transactions
),
earlier AS MATERIALIZED (FROM $transaction_rejects)
SELECT stg_id, earlier.reason AS old_reason, retried.reason AS new_reason,
       if(new_reason IS NULL, (SELECT count(*) FROM stg_transactions) - count(*) OVER ()
                              + row_number() OVER (ORDER BY turn NULLS LAST), NULL) AS fact_id,
       property_key, days_on_market, price_per_sqm_local
FROM earlier
JOIN retried USING (stg_id)
LEFT JOIN (FROM members UNION ALL SELECT property_id, property_key FROM repairs) USING (property_id)
