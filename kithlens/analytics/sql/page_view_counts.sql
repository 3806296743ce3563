-- Accesses and different visitors of every visited page.
SELECT what_page AS page_id, count(*) AS accesses, count(DISTINCT by_who) AS visitors
FROM access_log WHERE what_page IS NOT NULL GROUP BY 1
