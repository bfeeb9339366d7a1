-- Every agent id on every snapshot date, with its first line in that extract or nulls.
WITH stg_agents AS (FROM agent_snapshots),
lines AS MATERIALIZED (
    SELECT *, raw.snapshot_date FROM $typed_agents
    WHERE agent_id IS NOT NULL
    QUALIFY stg_id = min(stg_id) OVER (PARTITION BY raw.snapshot_date, agent_id)
)
SELECT *, stg_id IS NOT NULL AS in_roster
FROM (SELECT agent_id, unnest((SELECT list(DISTINCT snapshot_date) FROM agent_snapshots)) AS snapshot_date
      FROM (SELECT DISTINCT agent_id FROM lines))
LEFT JOIN lines USING (agent_id, snapshot_date)
