-- Each befriended id's count, and its position by number and by text.
SELECT friend_id AS page_id, count(*) AS friend_count,
       row_number() OVER (ORDER BY friend_id) AS numeric_position,
       row_number() OVER (ORDER BY friend_id::VARCHAR) AS text_position
FROM friendships WHERE friend_id IS NOT NULL GROUP BY 1
