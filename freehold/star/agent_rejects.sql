SELECT stg_id, raw.source_file AS source_file, agent_id, reason FROM $screened_agents WHERE reason IS NOT NULL
