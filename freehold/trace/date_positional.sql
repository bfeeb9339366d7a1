SELECT raw.listing_date AS listing_date, count(*) AS staged_rows,
       if(raw.listing_date IS NULL, DATE '1900-01-01', positional_date) AS result
FROM $typed_listings AS typed
GROUP BY ALL
