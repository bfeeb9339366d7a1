-- Each roster line with the reason that keeps it out of the agent dimension, if any.
SELECT *,
       CASE
           WHEN stg_id NOT IN (SELECT min(stg_id) FROM stg_agents
                               GROUP BY agent_id, agent_name, agency, specialization, country, phone, email,
                                        hire_date, active, experience_years) THEN 'duplicate'
           WHEN agent_id IS NULL THEN 'missing_id'
           WHEN agent_name IS NULL THEN 'missing_name'
           WHEN raw.hire_date IS NOT NULL AND hire_date IS NULL THEN 'malformed_date'
           WHEN raw.experience_years IS NOT NULL AND (experience_years BETWEEN 0 AND 255) IS NOT TRUE
               THEN 'malformed_number'
       END AS reason
FROM $typed_agents
