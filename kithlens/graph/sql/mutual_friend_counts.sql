-- Whether each declared pair is returned, and the friends that both declared.
WITH arcs AS (
    SELECT DISTINCT person_id, friend_id FROM friendships WHERE person_id <> friend_id
), shared AS (
    SELECT pair.person_id, pair.friend_id, count(*) AS n
    FROM arcs pair
    JOIN arcs theirs ON theirs.person_id = pair.friend_id
    SEMI JOIN arcs mine ON mine.person_id = pair.person_id AND mine.friend_id = theirs.friend_id
    GROUP BY 1, 2
)
SELECT person_id, friend_id,
       (friend_id, person_id) IN (SELECT (person_id, friend_id) FROM arcs) AS reciprocated,
       coalesce(n, 0) AS mutual_friends
FROM arcs LEFT JOIN shared USING (person_id, friend_id)
