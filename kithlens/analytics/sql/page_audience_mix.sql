-- Each page's accesses by the visitor's relation to it.
WITH classified AS (
    SELECT what_page,
           CASE WHEN by_who IS NULL THEN 'anonymous'
                WHEN by_who = what_page THEN 'own'
                WHEN EXISTS (SELECT 1 FROM friendships WHERE person_id = by_who AND friend_id = what_page) THEN 'friend'
                ELSE 'stranger' END AS audience
    FROM access_log WHERE what_page IS NOT NULL
)
SELECT what_page AS page_id,
       count(*) FILTER (audience = 'anonymous') AS anonymous_accesses,
       count(*) FILTER (audience = 'own') AS own_accesses,
       count(*) FILTER (audience = 'friend') AS friend_accesses,
       count(*) FILTER (audience = 'stranger') AS stranger_accesses
FROM classified GROUP BY 1
