-- One usable rate against the dollar per currency and day.
SELECT upper(trim(target_currency, ' ')) AS currency_code, fetch_date AS effective_date,
       arg_max(rate_to_base, stg_id) AS rate_to_usd
FROM stg_currency
WHERE upper(trim(base_currency, ' ')) = 'USD' AND trim(target_currency, ' ') <> ''
  AND isfinite(rate_to_base) AND rate_to_base > 0 AND fetch_date IS NOT NULL
GROUP BY ALL
