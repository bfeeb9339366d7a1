SELECT feed, file_name,
       count(*) FILTER (outcome = 'staged') AS rows_staged,
       count(*) FILTER (outcome = 'ragged') AS rows_ragged,
       count(*) FILTER (outcome = 'too_wide') AS rows_too_wide
FROM $screened_lines
GROUP BY ALL
