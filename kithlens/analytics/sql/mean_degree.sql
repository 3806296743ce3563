-- Friendship rows per profile row.
SELECT *, friendship_rows / nullif(profile_rows, 0) AS mean_degree
FROM (SELECT (SELECT count(*) FROM friendships) AS friendship_rows, (SELECT count(*) FROM profiles) AS profile_rows)
