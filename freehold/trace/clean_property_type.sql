SELECT raw.property_type AS property_type, count(*) AS staged_rows, typed.property_type AS result
FROM $typed_listings AS typed
GROUP BY ALL
