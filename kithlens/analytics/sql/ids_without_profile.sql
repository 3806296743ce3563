-- Ids in use that have no profile, with their rows in each role.
WITH strays AS (
    SELECT unnest([person_id, friend_id]) AS id FROM friendships
    UNION SELECT unnest([by_who, what_page]) FROM access_log
    EXCEPT SELECT page_id FROM profiles
)
SELECT id,
       (SELECT count(*) FROM friendships WHERE person_id = id) AS as_person,
       (SELECT count(*) FROM friendships WHERE friend_id = id) AS as_friend,
       (SELECT count(*) FROM access_log WHERE by_who = id) AS as_visitor,
       (SELECT count(*) FROM access_log WHERE what_page = id) AS as_page
FROM strays WHERE id IS NOT NULL
