WITH states AS (
    SELECT agent_id, snapshot_date, in_roster,
           if(in_roster, struct_pack(agent_name, agency, phone, email, active), NULL) AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY agent_id ORDER BY snapshot_date) AS changed
    FROM $roster_grid
)
SELECT row_number() OVER (ORDER BY min(snapshot_date) FILTER (changed), agent_id) AS agent_key, agent_id,
       unnest(last(content ORDER BY snapshot_date) FILTER (content IS NOT NULL)),
       arg_max(in_roster, snapshot_date) AS in_roster,
       min(snapshot_date) FILTER (changed) AS inserted_on, max(snapshot_date) FILTER (changed) AS updated_on
FROM states
GROUP BY agent_id
