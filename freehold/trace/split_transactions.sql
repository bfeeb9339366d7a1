SELECT source_file, coalesce(reason, 'accepted') AS outcome, count(*) AS staged_rows
FROM $screened_transactions
GROUP BY ALL
