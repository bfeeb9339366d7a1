SELECT stg_id, price_per_sqm, market_median,
       CASE WHEN price_per_sqm > 5 * market_median THEN 'high' WHEN price_per_sqm < market_median / 5 THEN 'low' END
           AS direction
FROM (SELECT *, median(price_per_sqm) OVER market AS market_median, count(*) OVER market AS deals
      FROM $priced_deals
      WINDOW market AS (PARTITION BY city, currency_code, transaction_type, year_number))
WHERE deals >= 10 AND direction IS NOT NULL
