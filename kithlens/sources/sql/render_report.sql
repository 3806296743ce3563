-- Each person's friend count with its report line.
SELECT page_id, name, coalesce(n, 0) AS friend_count,
       concat(name, chr(9), 'has ', coalesce(n, 0), ' friends') AS report_line
FROM (SELECT page_id, min(name) AS name FROM profiles GROUP BY 1)
FULL JOIN (SELECT friend_id AS page_id, count(*) AS n FROM friendships WHERE friend_id IS NOT NULL GROUP BY 1)
USING (page_id)
