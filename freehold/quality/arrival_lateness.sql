SELECT month_start, country_code, count(*) AS deals,
       count(*) FILTER (lag > 1) AS over_1_day, count(*) FILTER (lag > 7) AS over_7_days,
       count(*) FILTER (lag > 30) AS over_30_days,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM (SELECT *, (load_day - transaction_date)::INTEGER AS lag FROM $valid_deals)
GROUP BY ALL
