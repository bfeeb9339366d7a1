-- The mart over freshly staged files, which stand in for the staging tables.
WITH stg_listings AS (SELECT *, now() AS load_date FROM $stage_listings),
     stg_transactions AS (SELECT *, now() AS load_date FROM $stage_transactions),
     stg_agents AS (SELECT *, now() AS load_date FROM $stage_agents)
SELECT * FROM $mart_sales_by_location
