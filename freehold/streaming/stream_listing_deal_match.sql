SELECT listing.stg_id AS listing_stg_id, deal.stg_id AS deal_stg_id, property_id,
       if(price_local > 0, price_local, NULL) AS asking_price, sale_price_local AS deal_price
FROM $typed_listings AS listing
JOIN $valid_deals AS deal USING (property_id)
WHERE epoch_us(deal.load_date) - epoch_us(listing.load_date) BETWEEN -30 * 86400000000 AND 180 * 86400000000
