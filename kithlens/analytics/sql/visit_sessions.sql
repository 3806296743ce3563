-- Each person's accesses, cut at pauses of more than 1800 seconds.
WITH gaps AS (
    SELECT *, access_time - lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time) AS gap
    FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap <= 1800, 0, 1)) OVER (PARTITION BY by_who ORDER BY access_time) AS session FROM gaps
)
SELECT by_who AS person_id, session::INTEGER AS session_number,
       min(access_time) AS start_time, max(access_time) AS end_time,
       count(*) AS accesses, count(DISTINCT what_page) AS distinct_pages
FROM numbered GROUP BY 1, 2
