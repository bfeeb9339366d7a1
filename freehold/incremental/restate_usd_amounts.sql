SELECT deal.stg_id,
       arg_max(rate_to_base, (fetch_date, rate.stg_id)) FILTER (rate.load_date <= deal.load_date) AS booked_rate,
       sale_price_local / booked_rate AS booked_usd,
       arg_max(rate_to_base, (fetch_date, rate.stg_id)) AS final_rate,
       sale_price_local / final_rate AS final_usd,
       CASE
           WHEN final_rate IS NULL THEN 'unconverted'
           WHEN booked_rate IS NULL THEN 'filled'
           WHEN booked_rate <> final_rate THEN 'restated'
           ELSE 'unchanged'
       END AS state
FROM $valid_deals AS deal
LEFT JOIN (SELECT *, upper(trim(target_currency, ' ')) AS code FROM stg_currency
           WHERE upper(trim(base_currency, ' ')) = 'USD' AND code <> '' AND isfinite(rate_to_base) AND rate_to_base > 0)
       AS rate ON code = upper(deal.currency_code) AND fetch_date <= transaction_date
GROUP BY deal.stg_id, sale_price_local
