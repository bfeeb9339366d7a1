WITH compared AS (
    SELECT snapshot_date, agent_id, to_json(raw) AS new_line,
           lag(new_line) OVER (PARTITION BY agent_id ORDER BY snapshot_date) AS old_line
    FROM $roster_grid
),
differences AS (
    SELECT *, [name FOR name IN ['active', 'agency', 'agent_name', 'country', 'email', 'experience_years', 'hire_date',
                                 'phone', 'specialization']
               IF json_extract_string(new_line, name) IS DISTINCT FROM json_extract_string(old_line, name)] AS names
    FROM compared
)
SELECT snapshot_date, agent_id,
       CASE
           WHEN old_line IS NULL AND new_line IS NOT NULL THEN 'insert'
           WHEN old_line IS NOT NULL AND new_line IS NULL THEN 'delete'
           WHEN len(names) > 0 THEN 'update'
       END AS change_type,
       if(change_type = 'update', array_to_string(names, ','), NULL) AS changed_columns
FROM differences
WHERE change_type IS NOT NULL
