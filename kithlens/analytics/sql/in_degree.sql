-- Friendship rows per friend.
SELECT friend_id AS page_id, count(*) AS friend_count FROM friendships WHERE friend_id IS NOT NULL GROUP BY 1
