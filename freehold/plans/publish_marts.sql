SELECT 'mart_sales_by_location' AS view_name, count(*) AS row_count,
       coalesce(sum(total_transactions), 0)::BIGINT AS transactions_covered
FROM $mart_sales_by_location
UNION ALL
SELECT 'mart_sales_by_property_type', count(*), coalesce(sum(total_transactions), 0)::BIGINT
FROM $mart_sales_by_property_type
UNION ALL
SELECT 'mart_agent_performance', count(*), coalesce(sum(total_deals), 0)::BIGINT FROM $mart_agent_performance
UNION ALL
SELECT 'mart_monthly_trends', count(*), coalesce(sum(total_transactions), 0)::BIGINT FROM $mart_monthly_trends
UNION ALL
SELECT 'mart_buyer_analysis', count(*), coalesce(sum(total_transactions), 0)::BIGINT FROM $mart_buyer_analysis
UNION ALL
SELECT 'mart_full_dashboard', count(*), count(*) FROM $mart_full_dashboard
