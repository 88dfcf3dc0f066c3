-- Country service records flattened to the lookup.
SELECT name.common AS country, cca3 AS country_code, continents[1] AS region
FROM country_ref
