-- Each person's different friends, and how many are unvisited or inactive.
WITH classified AS (
    SELECT person_id,
           EXISTS (SELECT 1 FROM access_log WHERE by_who = person_id AND what_page = friend_id) AS visited,
           (SELECT max(access_time) FROM access_log WHERE by_who = friend_id) <= 568000 AS gone
    FROM (SELECT DISTINCT person_id, friend_id FROM friendships WHERE person_id <> friend_id)
)
SELECT person_id, count(*) AS friends, count(*) FILTER (NOT visited) AS unvisited,
       count(*) FILTER (gone) AS inactive, count(*) FILTER (NOT visited) / count(*) AS unvisited_share
FROM classified GROUP BY 1
