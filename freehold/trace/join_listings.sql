SELECT sale.stg_id, property_id, sale.country_code, sale_price_local, transaction_date, city, size_sqm, listing_date
FROM $typed_transactions AS sale
JOIN $dedup_keep_first USING (property_id)
