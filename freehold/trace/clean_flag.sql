SELECT raw.active AS active, count(*) AS staged_rows, typed.active AS result
FROM $typed_agents AS typed
GROUP BY ALL
