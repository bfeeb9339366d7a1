SELECT stg_id, agent_id, currency_code, commission_amount AS stated_amount,
       sale_price_local * commission_pct / 100 AS expected_amount,
       CASE
           WHEN stated_amount IS NULL THEN 'missing'
           WHEN stated_amount = 0 THEN 'zero'
           WHEN stated_amount < expected_amount THEN 'under'
           ELSE 'over'
       END AS finding
FROM $valid_deals
WHERE stated_amount IS NULL
   OR abs(stated_amount - expected_amount) > 0.01 AND abs(stated_amount - expected_amount) > 0.001 * expected_amount
