-- Moves from one page to another within 1800 seconds.
WITH steps AS (
    SELECT lag(what_page) OVER path AS from_page, what_page AS to_page, access_time - lag(access_time) OVER path AS gap
    FROM access_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL AND access_time IS NOT NULL
    WINDOW path AS (PARTITION BY by_who ORDER BY access_time, access_id, what_page)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE from_page <> to_page AND gap <= 1800 GROUP BY 1, 2
