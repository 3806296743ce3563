-- Volume, breadth and recency of every visitor's browsing.
SELECT *, floor((1000000 - last_time)::DOUBLE / 60 / 60 / 24 * 100 + 0.5) / 100 AS days_since_access
FROM (
    SELECT by_who AS person_id, count(*) AS accesses, count(DISTINCT what_page) AS distinct_pages,
           if(max(access_time) < 0, 0, max(access_time)) AS last_time
    FROM access_log WHERE by_who IS NOT NULL GROUP BY 1
)
