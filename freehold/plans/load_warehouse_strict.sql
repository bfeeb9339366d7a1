SELECT reason, count(stg_id) AS fatal_rows, min(stg_id) AS first_stg_id,
       if(sum(count(stg_id)) OVER () > 0, 'FAILED', 'SUCCESS') AS status,
       if(sum(count(stg_id)) OVER () > 0, 0, (SELECT count(*) FROM $fact_sales)) AS rows_published
FROM (VALUES ('unknown_agent'), ('date_out_of_range'), ('bad_listing_date')) AS fatal (reason)
LEFT JOIN $transaction_rejects USING (reason)
GROUP BY reason
