SELECT transaction_date - dayofweek(transaction_date)::INTEGER AS week_start, currency_code,
       count(*) FILTER (NOT late) AS deals, coalesce(sum(sale_price_local) FILTER (NOT late), 0) AS total_value,
       count(*) FILTER (late) AS late_deals
FROM (SELECT *, load_day - transaction_date > 30 AS late FROM $valid_deals)
GROUP BY ALL
