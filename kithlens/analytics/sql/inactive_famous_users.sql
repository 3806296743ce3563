-- People above the mean friend count who lost interest, and the visits they missed.
WITH famous AS (
    SELECT person_id, count(*) AS friend_count FROM friendships GROUP BY 1
    HAVING count(*) > (SELECT count(*) FROM friendships) / (SELECT nullif(count(*), 0) FROM profiles)
), gone AS (
    SELECT by_who AS person_id, greatest(max(access_time), 0) AS last_time FROM access_log GROUP BY 1
    HAVING max(access_time) <= 568000
)
SELECT person_id, (SELECT min(name) FROM profiles WHERE page_id = person_id) AS name, friend_count, last_time,
       (SELECT count(*) FROM access_log WHERE what_page = person_id AND access_time > last_time) AS missed_accesses
FROM famous JOIN gone USING (person_id)
