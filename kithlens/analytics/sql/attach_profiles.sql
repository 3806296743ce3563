-- Every visited page's accesses with its owner's name and nationality.
WITH identities AS (
    SELECT page_id, name, nationality FROM profiles
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY name NULLS LAST, nationality NULLS LAST) = 1
)
SELECT page_id, accesses, name, nationality
FROM (SELECT what_page AS page_id, count(*) AS accesses FROM access_log WHERE what_page IS NOT NULL GROUP BY 1)
LEFT JOIN identities USING (page_id)
