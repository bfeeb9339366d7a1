SELECT (transaction_date - listing_date)::INTEGER AS days_on_market, count(*) AS staged_rows
FROM $join_listings
GROUP BY ALL
