SELECT staged.currency_code, count(*) AS staged_rows, left(typed.currency_code, 3) AS result
FROM stg_transactions AS staged
JOIN $typed_transactions AS typed USING (stg_id)
GROUP BY ALL
