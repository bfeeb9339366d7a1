WITH RECURSIVE agents AS MATERIALIZED (
    SELECT agent_id, regexp_replace(raw.phone, '[^0-9]', '', 'g') AS digits, lower(trim(email, ' ')) AS mailbox
    FROM $typed_agents
    WHERE agent_id IS NOT NULL
),
personal AS MATERIALIZED (
    FROM (SELECT agent_id, digits AS contact FROM agents WHERE length(digits) >= 7
          UNION
          SELECT agent_id, mailbox FROM agents WHERE contains(mailbox, '@'))
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
links AS MATERIALIZED (
    SELECT one.agent_id AS a, two.agent_id AS b FROM personal AS one JOIN personal AS two USING (contact)
),
reached (agent_id, other) AS (
    SELECT agent_id, agent_id FROM agents
    UNION
    SELECT agent_id, b FROM reached JOIN links ON a = other
)
SELECT agent_id, min(other) AS person_id, count(*) AS person_size FROM reached GROUP BY ALL
