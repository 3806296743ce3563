-- Everyone's friendships made and friendships received.
WITH everyone AS (
    SELECT id FROM (SELECT page_id AS id FROM profiles UNION SELECT unnest([person_id, friend_id]) FROM friendships)
    WHERE id IS NOT NULL
)
SELECT id AS person_id,
       (SELECT count(*) FROM friendships f WHERE f.person_id = id) AS out_degree,
       (SELECT count(*) FROM friendships f WHERE f.friend_id = id) AS in_degree
FROM everyone
