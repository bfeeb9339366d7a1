-- One row per raw value of the three staging tables.
SELECT 'stg_listings' AS table_name, stg_id, column_name, value
FROM stg_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stg_id, load_date, source_file))))
UNION ALL
SELECT 'stg_transactions', stg_id, column_name, value
FROM stg_transactions
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stg_id, load_date, source_file))))
UNION ALL
SELECT 'stg_agents', stg_id, column_name, value
FROM stg_agents UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stg_id, load_date, source_file))))
