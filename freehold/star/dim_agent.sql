SELECT row_number() OVER (ORDER BY agent_id, stg_id) AS agent_key,
       agent_id, agent_name, agency, specialization, country, phone, email,
       coalesce(hire_date, DATE '1900-01-01') AS hire_date, active, experience_years::SMALLINT AS experience_years
FROM $screened_agents
WHERE reason IS NULL
