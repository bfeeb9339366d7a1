WITH spells AS MATERIALIZED (
    SELECT [city, country_code] AS place, date_trunc('month', listing_date)::DATE AS listed_in,
           date_trunc('month', closed_on)::DATE AS closed_in
    FROM $listing_spells
),
months AS (
    SELECT place, unnest(generate_series(min(listed_in), (SELECT max(greatest(listed_in, closed_in)) FROM spells),
                                         INTERVAL 1 MONTH))::DATE AS month_start
    FROM spells
    GROUP BY place
)
SELECT place[1] AS city, place[2] AS country_code, month_start,
       count(*) FILTER (listed_in = month_start) AS listed, count(*) FILTER (closed_in = month_start) AS closed,
       count(*) FILTER (listed_in <= month_start AND (closed_in <= month_start) IS NOT TRUE) AS open_at_end
FROM months
JOIN spells USING (place)
GROUP BY ALL
