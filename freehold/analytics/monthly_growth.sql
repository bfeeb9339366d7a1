WITH monthly AS (
    SELECT [currency_code, transaction_type] AS series, month_start, count(*) AS n, sum(sale_price_local) AS amount
    FROM $valid_deals
    GROUP BY ALL
),
months AS (
    SELECT series, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
    GROUP BY series
)
SELECT series[1] AS currency_code, series[2] AS transaction_type, month_start,
       coalesce(n, 0) AS deals, coalesce(amount, 0) AS total_value,
       total_value / lag(amount) OVER by_month AS month_ratio,
       total_value / lag(amount, 12) OVER by_month AS year_ratio,
       sum(total_value) OVER (by_month ROWS 11 PRECEDING) AS trailing_12_value
FROM months
LEFT JOIN monthly USING (series, month_start)
WINDOW by_month AS (PARTITION BY series ORDER BY month_start)
