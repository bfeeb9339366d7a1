WITH facts AS MATERIALIZED (
    WITH stg_listings AS (SELECT *, now() AS load_date FROM $stage_listings),
         stg_transactions AS (SELECT *, now() AS load_date FROM $stage_transactions),
         stg_agents AS (SELECT *, now() AS load_date FROM $stage_agents)
    SELECT count(*) AS total FROM $fact_sales
)
SELECT package_name, table_name, unnest(['RUNNING', 'SUCCESS']) AS status, unnest([NULL, total]) AS rows_loaded
FROM (SELECT 'load_staging' AS package_name, 'ALL' AS table_name, count(*) AS total
      FROM $screened_lines WHERE outcome = 'staged'
      UNION ALL
      SELECT 'load_warehouse', 'fact_sales', total FROM facts
      UNION ALL
      SELECT 'refresh', 'ALL', total FROM facts)
