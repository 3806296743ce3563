-- The eight most visited pages.
SELECT what_page AS page_id, count(*) AS accesses FROM access_log WHERE what_page IS NOT NULL
GROUP BY 1 ORDER BY accesses DESC, page_id LIMIT 8
