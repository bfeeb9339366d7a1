SELECT stg_id, load_day AS arrived_on,
       if(listed_on IS NULL OR rostered_on IS NULL, NULL, greatest(load_day, listed_on, rostered_on)) AS loaded_on,
       (loaded_on - arrived_on)::INTEGER AS days_parked,
       CASE WHEN days_parked = 0 THEN 'direct' WHEN days_parked > 0 THEN 'replayed' ELSE 'parked' END AS state
FROM $valid_deals
LEFT JOIN (SELECT property_id, min(load_day) AS listed_on FROM $typed_listings GROUP BY ALL) USING (property_id)
LEFT JOIN (SELECT agent_id, min(make_timestamp(epoch_us(raw.load_date))::DATE) AS rostered_on
           FROM $typed_agents GROUP BY ALL) USING (agent_id)
