-- needs: countries
-- One lookup row per country name.
SELECT DISTINCT ON (country) country, country_code, region
FROM countries WHERE country IS NOT NULL
ORDER BY country, country_code, region
