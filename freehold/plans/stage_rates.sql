WITH answers AS MATERIALIZED (SELECT DISTINCT payload_id, body FROM rate_payloads WHERE json_valid(body))
SELECT payload_id, body ->> 'base' AS base_currency, key AS target_currency,
       try_cast(regexp_extract(value ->> '$$', '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1)
                AS DOUBLE) AS rate_to_base,
       try_strptime(regexp_extract(replace(body ->> 'date', '/', '-'), '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) *\z', 1),
                    '%Y-%m-%d')::DATE AS fetch_date
FROM answers, json_each(body, '$$.rates')
WHERE json_type(body, '$$.base') = 'VARCHAR' AND trim(base_currency, ' ') <> '' AND fetch_date IS NOT NULL
  AND json_type(body, '$$.rates') = 'OBJECT' AND rate_to_base > 0 AND isfinite(rate_to_base)
