-- Each page's visits, those that its owner returned within a day, and the mean wait.
WITH visits AS (
    SELECT DISTINCT by_who, what_page, access_time FROM access_log
    WHERE by_who <> what_page AND access_time IS NOT NULL
), waits AS (
    SELECT visit.what_page AS page_id, min(answer.access_time) - visit.access_time AS wait
    FROM visits visit
    LEFT JOIN visits answer
           ON answer.by_who = visit.what_page AND answer.what_page = visit.by_who
          AND answer.access_time > visit.access_time AND answer.access_time <= visit.access_time + 86400
    GROUP BY visit.by_who, visit.what_page, visit.access_time
)
SELECT page_id, count(*) AS visits, count(wait) AS returned_count, avg(wait) AS mean_wait_seconds
FROM waits GROUP BY 1
