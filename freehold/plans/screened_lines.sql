-- Every landed line with its fields and what staging does with it.
SELECT feed, file_name, line_no, line_text,
       [nullif(field, '') FOR field IN string_split(line_text, separator)] AS fields,
       CASE
           WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
           WHEN len(fields) <> len(widths) THEN 'ragged'
           WHEN list_bool_or([length(pair[1]) > least(pair[2], 50) FOR pair IN list_zip(fields, widths)])
               THEN 'too_wide'
           ELSE 'staged'
       END AS outcome
FROM landed_lines
JOIN (VALUES ('listings', ',', [20, 50, 100, 10, 10, 30, 20, 10, 10, 10, 10, 500, 30, 30, 20]),
             ('transactions', ',', [20, 20, 20, 20, 30, 10, 20, 30, 30, 100, 50, 10]),
             ('agents', '|', [20, 200, 200, 100, 10, 50, 200, 30, 10, 10]))
     AS layouts (feed, separator, widths) USING (feed)
