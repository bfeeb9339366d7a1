SELECT table_name, stg_id, column_name,
       CASE
           WHEN column_name = 'amenities' THEN 500
           WHEN column_name IN ('agent_name', 'agency', 'email') THEN 200
           WHEN column_name IN ('city', 'buyer_nationality', 'specialization') THEN 100
           WHEN column_name IN ('property_type', 'payment_method', 'phone') THEN 50
           WHEN column_name IN ('price_local', 'sale_price_local', 'commission_amount', 'status',
                                'listing_date', 'transaction_date', 'hire_date') THEN 30
           WHEN column_name IN ('property_id', 'transaction_id', 'agent_id', 'size_sqm', 'transaction_type',
                                'commission_pct') THEN 20
           ELSE 10
       END AS declared_width,
       length(value)::INTEGER AS actual_length
FROM $staged_cells
WHERE actual_length > declared_width
