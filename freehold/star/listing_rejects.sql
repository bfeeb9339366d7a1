SELECT stg_id, source_file, property_id, reason FROM $screened_listings WHERE reason IS NOT NULL
