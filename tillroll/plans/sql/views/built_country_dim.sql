SELECT CAST(row_number() OVER (ORDER BY Country) AS INTEGER) AS country_id, Country AS country_name
FROM (SELECT DISTINCT Country FROM clean_lines WHERE Country IS NOT NULL)
