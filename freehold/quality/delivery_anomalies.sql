WITH counted AS MATERIALIZED (
    SELECT table_name, load_day, count(*) AS staged, count(reason) AS rejected
    FROM (SELECT 'stg_listings' AS table_name, load_day, reason FROM $screened_listings
          UNION ALL
          SELECT 'stg_transactions', load_day, reason FROM $screened_transactions)
    GROUP BY ALL
),
days AS (
    SELECT table_name, load_day, coalesce(staged, 0) AS rows_staged, coalesce(rejected, 0) AS rows_rejected,
           sqrt(rows_staged) AS volume, rejected / staged AS share
    FROM (SELECT table_name,
                 unnest(generate_series(min(load_day), (SELECT max(load_day) FROM counted), INTERVAL 1 DAY))::DATE
                     AS load_day
          FROM counted GROUP BY table_name)
    LEFT JOIN counted USING (table_name, load_day)
),
scored AS (
    SELECT *, if(count(*) OVER history >= 7, 1, NULL) AS known, avg(sign(rows_staged)) OVER history AS regularity,
           (volume - avg(volume) OVER history)
               / nullif(greatest(stddev_pop(volume) OVER history, 0.02 * avg(volume) OVER history), 0) AS volume_gap,
           (share - avg(share) OVER history) / greatest(stddev_pop(share) OVER history, 0.02) AS reject_gap
    FROM days
    WINDOW history AS (PARTITION BY table_name ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, load_day, rows_staged, rows_rejected,
       known * volume_gap AS volume_score, known * reject_gap AS reject_score,
       (rows_staged = 0 AND known * regularity >= 0.9 OR round(greatest(abs(volume_score), reject_score), 6) > 4)
           IS TRUE AS unusual
FROM scored
