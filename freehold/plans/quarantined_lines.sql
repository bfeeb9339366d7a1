SELECT feed, file_name AS source_file, line_no, line_text, outcome AS reason
FROM $screened_lines
WHERE outcome IN ('ragged', 'too_wide')
