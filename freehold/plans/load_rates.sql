WITH quotes AS MATERIALIZED (FROM $quoted_rates), stg_currency AS (FROM quotes)
SELECT * FROM $dim_currency
