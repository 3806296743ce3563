-- Accesses per visited page.
SELECT what_page AS id, count(*) AS n FROM access_log WHERE what_page IS NOT NULL GROUP BY 1
