-- Every staged transaction with typed values and trimmed codes.
SELECT stg_id, load_date, source_file,
       try_cast(regexp_extract(COLUMNS(['transaction_id', 'property_id', 'agent_id']),
                               '^ *([0-9]{1,18}) *\z', 1) AS BIGINT),
       nullif(nullif(try_cast(regexp_extract(COLUMNS(['sale_price_local', 'commission_pct', 'commission_amount']),
                                             '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1)
                              AS DOUBLE), 'inf'), '-inf'),
       try_strptime(regexp_extract(regexp_replace(replace(transaction_date, '/', '-'), '^ *0000', ''),
                                   '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) *\z', 1), '%Y-%m-%d')::DATE AS transaction_date,
       transaction_type, buyer_nationality,
       trim(currency_code, ' ') AS currency_code,
       trim(country_code, ' ') AS country_code,
       CASE upper(trim(payment_method, ' '))
           WHEN 'BANK TRANSFER' THEN 'Bank Transfer'
           WHEN 'INSTALMENT' THEN 'Installment'
           ELSE trim(payment_method, ' ')
       END AS payment_method,
       make_timestamp(epoch_us(load_date))::DATE AS load_day
FROM stg_transactions
