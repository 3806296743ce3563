-- Each person's pages that they opened more than once, in order.
SELECT by_who AS person_id, what_page AS page_id, count(*) AS accesses,
       (row_number() OVER (PARTITION BY by_who ORDER BY count(*) DESC, what_page))::INTEGER AS place,
       count(*) / sum(count(*)) OVER (PARTITION BY by_who) AS share
FROM access_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL
GROUP BY 1, 2 QUALIFY accesses > 1
