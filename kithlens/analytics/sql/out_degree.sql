-- Friendship rows per declaring person.
SELECT person_id, count(*) AS friend_count FROM friendships WHERE person_id IS NOT NULL GROUP BY 1
