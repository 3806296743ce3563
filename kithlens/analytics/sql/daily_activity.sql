-- Each day's accesses, visitors, pages, arrivals and departures.
WITH timed AS (
    SELECT by_who, what_page, floor(access_time / 86400)::BIGINT AS access_day
    FROM access_log WHERE access_time IS NOT NULL
), spans AS (
    SELECT min(access_day) AS first_day, max(access_day) AS final_day
    FROM timed WHERE by_who IS NOT NULL GROUP BY by_who
)
SELECT access_day, count(*) AS accesses,
       count(DISTINCT by_who) AS active_people, count(DISTINCT what_page) AS pages_opened,
       (SELECT count(*) FROM spans WHERE first_day = access_day) AS new_people,
       (SELECT count(*) FROM spans WHERE final_day = access_day) AS last_seen_people
FROM timed GROUP BY 1
