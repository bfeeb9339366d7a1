WITH days AS (
    SELECT day::DATE AS full_date, count(stg_id) AS staged_rows
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS calendar (day)
    LEFT JOIN $typed_transactions ON transaction_date = day::DATE
    GROUP BY ALL
)
SELECT * FROM $described_days
