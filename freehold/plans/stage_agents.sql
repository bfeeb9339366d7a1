SELECT row_number() OVER (ORDER BY file_name, line_no) AS stg_id, file_name AS source_file,
       fields[1] AS agent_id, fields[2] AS agent_name, fields[3] AS agency, fields[4] AS specialization,
       fields[5] AS country, fields[6] AS phone, fields[7] AS email, fields[8] AS hire_date, fields[9] AS active,
       fields[10] AS experience_years
FROM $screened_lines
WHERE feed = 'agents' AND outcome = 'staged'
