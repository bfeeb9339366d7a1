WITH entries AS (
    SELECT *, max(log_id) FILTER (status = 'RUNNING') OVER (PARTITION BY package_name ORDER BY log_id) AS run_id
    FROM load_log
),
closings AS (
    SELECT * FROM entries
    WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY log_id) = 1
),
runs AS (
    SELECT opening.log_id, opening.package_name, opening.run_start,
           coalesce(closing.status, if(opening.log_id < max(opening.log_id) OVER (PARTITION BY opening.package_name),
                                       'ABANDONED', 'OPEN')) AS outcome,
           closing.rows_loaded, closing.error_message,
           (epoch_us(closing.run_end) - epoch_us(opening.run_start)) / 1e6 AS duration_seconds
    FROM load_log AS opening
    LEFT JOIN closings AS closing ON closing.run_id = opening.log_id
    WHERE opening.status = 'RUNNING'
)
SELECT * EXCLUDE (successes), row_number() OVER (PARTITION BY package_name, successes ORDER BY log_id) AS attempt
FROM (SELECT *, count(*) FILTER (outcome = 'SUCCESS')
                OVER (PARTITION BY package_name ORDER BY log_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes
      FROM runs)
