SELECT transaction_id, stg_id, load_date, property_id, agent_id, sale_price_local, currency_code, transaction_date,
       min(load_date) OVER versions AS first_load_date, count(*) OVER versions AS deliveries
FROM $valid_deals
WHERE transaction_id IS NOT NULL
WINDOW versions AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (versions ORDER BY load_date DESC, stg_id DESC) = 1
