-- Each person's eight undeclared friends of friends with the most friends in between.
WITH arcs AS (
    SELECT DISTINCT person_id, friend_id FROM friendships WHERE person_id <> friend_id
), candidates AS (
    SELECT mine.person_id, theirs.friend_id, count(*) AS via_friends
    FROM arcs mine JOIN arcs theirs ON theirs.person_id = mine.friend_id AND theirs.friend_id <> mine.person_id
    GROUP BY 1, 2
)
SELECT person_id,
       (row_number() OVER (PARTITION BY person_id ORDER BY via_friends DESC, friend_id))::INTEGER AS place,
       friend_id AS candidate_id, via_friends
FROM candidates ANTI JOIN arcs USING (person_id, friend_id)
QUALIFY place <= 8
