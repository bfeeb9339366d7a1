-- DuckDB's levenshtein counts bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH spellings AS MATERIALIZED (
    SELECT trim(country_code, ' ') AS country_code, city,
           string_split(lower(trim(city, ' ')), '') AS letters, count(*) AS n
    FROM stg_listings
    WHERE trim(city, ' ') <> '' AND trim(country_code, ' ') <> ''
    GROUP BY ALL
),
pairs AS (
    SELECT country_code, rare.city, rare.n AS city_rows, common.city AS suggested_city, common.n AS suggested_rows,
           list_distinct(rare.letters || common.letters) AS alphabet, rare.letters AS written, common.letters AS meant
    FROM spellings AS rare
    JOIN spellings AS common USING (country_code)
    WHERE common.n >= 10 * rare.n
)
SELECT country_code, city, city_rows, suggested_city, suggested_rows,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN written], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN meant], ''))::INTEGER AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY country_code, city ORDER BY distance, suggested_rows DESC, suggested_city) = 1
