-- Every roster line with typed, cleaned values, and its delivered text as the struct raw.
SELECT stg_id, staged AS raw, agent_name, agency, specialization, email,
       try_cast(regexp_extract(agent_id, '^ *([0-9]{1,18}) *\z', 1) AS BIGINT) AS agent_id,
       try_cast(regexp_extract(experience_years, '^ *([+-]?[0-9]{1,18}) *\z', 1) AS BIGINT) AS experience_years,
       CASE WHEN regexp_matches(hire_date, '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}') AND hire_date[:4] <> '0000'
            THEN try_cast(concat_ws('-', hire_date[1:4], hire_date[6:7], hire_date[9:10]) AS DATE)
       END AS hire_date,
       trim(country, ' ') AS country,
       if(phone IS NULL OR trim(phone, ' ') = 'N/A', '', phone) AS phone,
       coalesce(upper(trim(active, ' ')) IN ('Y', 'YES', '1', 'TRUE'), true) AS active
FROM stg_agents AS staged
