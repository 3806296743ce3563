-- The visitors whose accesses outnumber their different pages.
SELECT by_who AS person_id, count(*) AS accesses, count(DISTINCT what_page) AS distinct_pages
FROM access_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL
GROUP BY 1 HAVING accesses > distinct_pages
