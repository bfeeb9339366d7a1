SELECT row_number() OVER (ORDER BY file_name, line_no) AS stg_id, file_name AS source_file,
       fields[1] AS transaction_id, fields[2] AS property_id, fields[3] AS agent_id, fields[4] AS transaction_type,
       fields[5] AS sale_price_local, fields[6] AS currency_code, fields[7] AS commission_pct,
       fields[8] AS commission_amount, fields[9] AS transaction_date, fields[10] AS buyer_nationality,
       fields[11] AS payment_method, fields[12] AS country_code
FROM $screened_lines
WHERE feed = 'transactions' AND outcome = 'staged'
