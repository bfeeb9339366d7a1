SELECT raw.status AS status, count(*) AS staged_rows, typed.status AS result
FROM $typed_listings AS typed
GROUP BY ALL
