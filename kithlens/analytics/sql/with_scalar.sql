-- Each person's declared friendships beside the network's average.
SELECT person_id, count(*) AS friend_count,
       (SELECT count(*) FROM friendships) / (SELECT nullif(count(*), 0) FROM profiles) AS mean_degree
FROM friendships WHERE person_id IS NOT NULL GROUP BY 1
