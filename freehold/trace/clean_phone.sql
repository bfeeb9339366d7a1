SELECT raw.phone AS phone, count(*) AS staged_rows, typed.phone AS result
FROM $typed_agents AS typed
GROUP BY ALL
