WITH legacy AS (
    SELECT deal.stg_id, count(*) AS legacy_rows
    FROM $valid_deals AS deal
    JOIN $typed_listings AS listing USING (property_id)
    JOIN $dim_location AS place ON place.city = listing.city AND place.country_code = left(deal.country_code, 2)
    WHERE transaction_id IS NOT NULL AND year(listing_date) BETWEEN 2020 AND 2026
      AND property_id IN (SELECT property_id FROM $dim_property)
      AND deal.agent_id IN (SELECT agent_id FROM $dim_agent)
    GROUP BY ALL
)
SELECT stg_id, transaction_id, property_id,
       coalesce(legacy.legacy_rows, 0) AS legacy_rows, (reason IS NULL)::BIGINT AS current_rows
FROM $screened_transactions
LEFT JOIN legacy USING (stg_id)
WHERE coalesce(legacy.legacy_rows, 0) <> current_rows
