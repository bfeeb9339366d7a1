SELECT *, rank() OVER (market ORDER BY deals DESC)::INTEGER AS agency_rank,
       sum(deal_share * deal_share) OVER market AS concentration
FROM (SELECT country_code, year_number, agency, count(*) AS deals, count(DISTINCT agent_id) AS agents,
             count(*) / sum(count(*)) OVER (PARTITION BY country_code, year_number) AS deal_share
      FROM $valid_deals
      JOIN $first_roster_lines USING (agent_id)
      WHERE agency <> ''
      GROUP BY country_code, year_number, agency)
WINDOW market AS (PARTITION BY country_code, year_number)
