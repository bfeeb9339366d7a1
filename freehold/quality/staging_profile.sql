SELECT table_name, column_name, sum(n)::BIGINT AS total_rows,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blank_rows,
       sum(if(trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% '), n, 0))::BIGINT AS padded_rows,
       count(value) AS distinct_values, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_rows
FROM (SELECT table_name, column_name, value, count(*) AS n FROM $staged_cells GROUP BY ALL)
GROUP BY ALL
