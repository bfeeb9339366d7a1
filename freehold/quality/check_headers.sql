WITH layouts AS (
    SELECT 'listings' AS feed, ',' AS separator, list(column_name)[4:] AS declared FROM (DESCRIBE stg_listings)
    UNION ALL
    SELECT 'transactions', ',', list(column_name)[4:] FROM (DESCRIBE stg_transactions)
    UNION ALL
    SELECT 'agents', '|', list(column_name)[4:] FROM (DESCRIBE stg_agents)
),
headers AS (
    SELECT feed, file_name, declared, [lower(trim(name, ' ')) FOR name IN string_split(header, separator)] AS names
    FROM (SELECT feed, file_name,
                 coalesce(any_value(replace(line_text, chr(65279), '')) FILTER (line_no = 1), '') AS header
          FROM landed_lines
          GROUP BY ALL)
    JOIN layouts USING (feed)
)
SELECT feed, file_name,
       CASE
           WHEN names = [''] THEN 'absent'
           WHEN names = declared THEN 'as_declared'
           WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
           ELSE 'different'
       END AS verdict,
       coalesce(array_to_string([name FOR name IN declared IF name NOT IN names], ','), '') AS missing_fields
FROM headers
