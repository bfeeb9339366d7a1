SELECT property_id, count(*) AS staged_rows, property_key
FROM $typed_transactions
LEFT JOIN $dim_property USING (property_id)
GROUP BY ALL
