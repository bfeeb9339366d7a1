-- Each listing with the reason that keeps it out of the property dimension, if any.
SELECT *,
       if(property_id IS NOT NULL AND row_number() OVER (PARTITION BY property_id ORDER BY stg_id) > 1,
          'duplicate', fault) AS reason
FROM $checked_listings
