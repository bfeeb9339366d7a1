SELECT country_code, year_number,
       row_number() OVER (market ORDER BY deals DESC, properties DESC, agent_id)::INTEGER AS agent_rank,
       agent_id, agent_name, deals, properties, deals / sum(deals) OVER market AS deal_share
FROM (SELECT country_code, year_number, agent_id, count(*) AS deals, count(DISTINCT property_id) AS properties
      FROM $valid_deals
      WHERE agent_id IS NOT NULL
      GROUP BY ALL)
LEFT JOIN $first_roster_lines USING (agent_id)
WINDOW market AS (PARTITION BY country_code, year_number)
QUALIFY agent_rank <= 10
