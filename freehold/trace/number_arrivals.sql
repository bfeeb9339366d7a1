SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY file_name, line_no) AS stg_id,
       file_name AS source_file, line_no
FROM $screened_lines
WHERE outcome = 'staged'
