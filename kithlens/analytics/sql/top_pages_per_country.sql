-- The top eight pages for visitors from each country.
WITH countries AS (
    SELECT page_id AS id, min(country_code) AS country_code FROM profiles GROUP BY 1
)
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, what_page))::INTEGER AS place,
       what_page AS page_id, count(*) AS accesses
FROM access_log LEFT JOIN countries ON id = by_who
WHERE what_page IS NOT NULL GROUP BY country_code, what_page QUALIFY place <= 8
