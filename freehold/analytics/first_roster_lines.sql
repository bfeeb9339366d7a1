-- The roster line that arrived first for each agent id.
SELECT agent_id, agent_name, trim(agency, ' ') AS agency
FROM $typed_agents
QUALIFY stg_id = min(stg_id) OVER (PARTITION BY agent_id)
