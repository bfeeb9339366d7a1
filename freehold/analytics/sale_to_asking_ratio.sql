SELECT sale.stg_id, sale.property_id, sale_price_local AS sale_price,
       count(offer.stg_id) OVER (PARTITION BY sale.stg_id) AS offers,
       offer.stg_id AS listing_stg_id, price_local AS asking_price, sale_price_local / price_local AS ratio
FROM $valid_deals AS sale
LEFT JOIN (FROM $typed_listings WHERE currency_code <> '' AND price_local > 0) AS offer
       ON offer.property_id = sale.property_id AND offer.currency_code = sale.currency_code
      AND offer.load_day <= transaction_date
WHERE transaction_type = 'Sale'
QUALIFY row_number() OVER (PARTITION BY sale.stg_id ORDER BY offer.load_date DESC, offer.stg_id DESC) = 1
