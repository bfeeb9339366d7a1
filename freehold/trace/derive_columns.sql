SELECT stg_id, transaction_date, listing_date AS listed_on, fact.sale_price_local, fact.size_sqm,
       date_key, listing_date_key, days_on_market, price_per_sqm_local
FROM $accepted_transactions AS fact
JOIN $screened_transactions USING (stg_id)
