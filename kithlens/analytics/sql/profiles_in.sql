-- All profile rows of the eight most visited pages.
SELECT page_id, name, nationality, country_code, hobby FROM profiles
WHERE page_id IN (
    SELECT what_page FROM access_log WHERE what_page IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8
)
