-- The markets served: country code, name and sales region.
SELECT *
FROM (VALUES ('US', 'United States', 'North America'),
             ('UK', 'United Kingdom', 'Europe'),
             ('UAE', 'UAE', 'Middle East'),
             ('SA', 'Saudi Arabia', 'Middle East'),
             ('EG', 'Egypt', 'Middle East')) AS countries (country_code, country_name, region)
