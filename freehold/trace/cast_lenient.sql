SELECT staged.sale_price_local, count(*) AS staged_rows, typed.sale_price_local AS result
FROM stg_transactions AS staged
JOIN $typed_transactions AS typed USING (stg_id)
GROUP BY ALL
