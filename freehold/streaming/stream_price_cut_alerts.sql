SELECT *, row_number() OVER (PARTITION BY property_id, currency_code ORDER BY stg_id) AS cut_no
FROM (SELECT stg_id, property_id, currency_code, load_date,
             lag(price_local) OVER (PARTITION BY property_id, currency_code ORDER BY stg_id) AS previous_price,
             price_local AS new_price
      FROM $typed_updates
      WHERE property_id IS NOT NULL AND currency_code <> '' AND price_local > 0)
WHERE new_price < previous_price
