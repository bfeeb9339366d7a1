SELECT stg_id, agent_id, currency_code, transaction_date, sale_price_local * commission_pct / 100 AS commission,
       sum(commission) OVER (PARTITION BY agent_id, currency_code, year_number ORDER BY transaction_date, stg_id)
           AS year_to_date,
       count(*) OVER (PARTITION BY agent_id, currency_code ORDER BY transaction_date
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW) AS deals_90_days
FROM $valid_deals
WHERE agent_id IS NOT NULL
