SELECT staged.transaction_date, count(*) AS staged_rows, typed.transaction_date AS result
FROM stg_transactions AS staged
JOIN $typed_transactions AS typed USING (stg_id)
GROUP BY ALL
