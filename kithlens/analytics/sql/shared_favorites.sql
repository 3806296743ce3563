-- Pairs of pages with at least three fans in common.
WITH fans AS (
    SELECT by_who, what_page, count(*) OVER (PARTITION BY what_page) AS fan_count
    FROM access_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT a.what_page AS page_a, b.what_page AS page_b, count(*) AS shared_fans,
       count(*) / (a.fan_count + b.fan_count - count(*)) AS similarity
FROM fans a JOIN fans b ON a.by_who = b.by_who AND a.what_page < b.what_page
GROUP BY 1, 2, a.fan_count, b.fan_count HAVING count(*) >= 3
