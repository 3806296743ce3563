-- Each first visit, followed back through the friend who last came in the day before it.
WITH RECURSIVE visit AS (
    SELECT what_page AS page_id, by_who AS person_id, min(access_time) AS first_time FROM access_log
    WHERE by_who <> what_page AND access_time IS NOT NULL GROUP BY ALL
), friend AS MATERIALIZED (
    SELECT DISTINCT visit.*, friend_id
    FROM visit JOIN friendships USING (person_id) JOIN friendship_times USING (friendship_id)
    WHERE declared_time <= first_time
), followed AS MATERIALIZED (
    SELECT friend.page_id, friend.person_id, friend.first_time,
           first(friend_id ORDER BY visit.first_time DESC, friend_id) AS source_id
    FROM friend JOIN visit ON visit.page_id = friend.page_id AND visit.person_id = friend_id
    WHERE friend.first_time - visit.first_time BETWEEN 1 AND 86400
    GROUP BY ALL
), traced AS (
    SELECT *, NULL::BIGINT AS source_id, person_id AS origin_id, 0 AS depth
    FROM visit ANTI JOIN followed USING (page_id, person_id)
    UNION ALL
    SELECT followed.*, origin_id, depth + 1
    FROM followed JOIN traced ON traced.page_id = followed.page_id AND traced.person_id = followed.source_id
)
SELECT *, count(*) OVER (PARTITION BY page_id, origin_id) AS cascade_size FROM traced
