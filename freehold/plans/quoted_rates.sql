-- The staged history of rates followed by those of the landed answers, numbered in that order.
SELECT * REPLACE (row_number() OVER (ORDER BY fetched_at NULLS FIRST, payload_id, stg_id, target_currency) AS stg_id)
FROM (FROM stg_currency
      UNION ALL BY NAME
      FROM $stage_rates JOIN (SELECT DISTINCT payload_id, fetched_at FROM rate_payloads) USING (payload_id))
