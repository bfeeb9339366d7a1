SELECT staged.payment_method, count(*) AS staged_rows, typed.payment_method AS result
FROM stg_transactions AS staged
JOIN $typed_transactions AS typed USING (stg_id)
GROUP BY ALL
