WITH per_id AS (
    SELECT table_name, column_name, is_key,
           try_cast(regexp_extract(value, '^ *([0-9]{1,18}) *\z', 1) AS BIGINT) AS id, count(stg_id) AS n,
           count(stg_id) FILTER (value IS NULL) AS nulls, count(*) FILTER (trim(value, ' ') = '') AS blanks
    FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) = 1 AS is_key
          FROM (VALUES ('stg_listings', ['property_id', 'property_type', 'city', 'country_code']),
                       ('stg_agents', ['agent_id', 'agent_name']),
                       ('stg_transactions', ['transaction_id', 'property_id', 'agent_id', 'transaction_date']))
               AS required (table_name, names))
    LEFT JOIN $staged_cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS total_rows, sum(nulls)::BIGINT AS null_rows,
       sum(blanks)::BIGINT AS blank_rows,
       if(is_key, count(id) FILTER (n > 1), NULL) AS repeated_keys,
       if(is_key, sum(if(id IS NULL, 0, n - 1)), NULL)::BIGINT AS surplus_rows
FROM per_id
GROUP BY table_name, column_name, is_key
