-- People per friend count, and the share with at least that count.
WITH everyone AS (
    SELECT id FROM (SELECT page_id AS id FROM profiles UNION SELECT unnest([person_id, friend_id]) FROM friendships)
    WHERE id IS NOT NULL
), degrees AS (
    SELECT 'out' AS direction, (SELECT count(*) FROM friendships WHERE person_id = id) AS degree FROM everyone
    UNION ALL SELECT 'in', (SELECT count(*) FROM friendships WHERE friend_id = id) FROM everyone
)
SELECT direction, degree, count(*) AS people,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM everyone) AS share_at_least
FROM degrees GROUP BY 1, 2
