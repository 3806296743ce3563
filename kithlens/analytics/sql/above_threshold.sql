-- The people who declared more friendships than the network's average.
SELECT person_id, count(*) AS friend_count FROM friendships WHERE person_id IS NOT NULL GROUP BY 1
HAVING count(*) > (SELECT count(*) FROM friendships) / (SELECT nullif(count(*), 0) FROM profiles)
