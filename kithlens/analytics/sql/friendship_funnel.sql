-- First visits with no earlier friendship either way, and the friendships that followed.
WITH contact AS (
    SELECT by_who, what_page, min(access_time) AS time FROM access_log
    WHERE by_who <> what_page AND access_time IS NOT NULL GROUP BY ALL
), declared AS (
    SELECT person_id, friend_id, min(declared_time) AS time
    FROM friendships JOIN friendship_times USING (friendship_id) GROUP BY ALL
)
SELECT floor(contact.time / 86400)::BIGINT AS contact_day, count(*) AS contacts, count(forth.time) AS befriended,
       count(forth.time + back.time) AS reciprocated,
       quantile_disc(forth.time - contact.time, 0.5) AS median_wait_seconds
FROM contact
LEFT JOIN declared AS forth ON forth.person_id = by_who AND forth.friend_id = what_page
LEFT JOIN declared AS back ON back.person_id = what_page AND back.friend_id = by_who
WHERE coalesce(least(forth.time, back.time) >= contact.time, true)
GROUP BY contact_day
