WITH spells AS MATERIALIZED (
    SELECT [country_code] AS country, closed_on IS NOT NULL AS is_closed,
           (coalesce(closed_on, greatest(max(listing_date) OVER (), (SELECT max(transaction_date) FROM $valid_deals)))
            - listing_date)::INTEGER AS days
    FROM $listing_spells
),
steps AS (
    SELECT country, duration_days, count(*) AS at_risk, count(*) FILTER (is_closed AND days = duration_days) AS closed
    FROM (SELECT DISTINCT country, days AS duration_days FROM spells WHERE is_closed)
    JOIN spells USING (country)
    WHERE days >= duration_days
    GROUP BY ALL
)
SELECT country[1] AS country_code, duration_days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY country ORDER BY duration_days) AS survival
FROM steps
