SELECT stg_id, transaction_date, currency_code, effective_date, rate_to_usd, sale_price_usd FROM $deals_in_usd
