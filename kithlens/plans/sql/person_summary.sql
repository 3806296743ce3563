-- Popularity, friends, neglect and engagement of every profiled person.
WITH neglected AS (
    SELECT person_id, friend_id FROM friendships EXCEPT SELECT by_who, what_page FROM access_log
), summary AS (
    SELECT page_id, name,
           (SELECT count(*) FROM friendships WHERE friend_id = page_id) AS in_degree,
           (SELECT count(*) FROM friendships WHERE person_id = page_id) AS out_degree,
           (SELECT count(*) FROM access_log WHERE what_page = page_id) AS accesses_received,
           (SELECT count(*) FROM access_log WHERE by_who = page_id) AS accesses_made,
           (SELECT count(friend_id) FROM neglected WHERE person_id = page_id) AS unvisited_friends,
           (SELECT max(access_time) FROM access_log WHERE by_who = page_id) AS last_time
    FROM (SELECT page_id, min(name) AS name FROM profiles GROUP BY 1)
)
SELECT * EXCLUDE (last_time),
       CASE WHEN last_time IS NULL THEN 'never' WHEN last_time <= 568000 THEN 'inactive' ELSE 'active' END AS status,
       out_degree > (SELECT count(*) FROM friendships) / (SELECT nullif(count(*), 0) FROM profiles) AS above_average
FROM summary
