SELECT * EXCLUDE (stg_id, load_date, source_file), count(*) AS staged_rows FROM stg_agents GROUP BY ALL
