-- How often each profiled or befriended person is named as a friend.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS friend_id
    FROM friendship_lines
), people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           nullif(split_part(raw_line, ',', 2), '') AS name
    FROM profile_lines
)
SELECT page_id, name, coalesce(n, 0) AS friend_count,
       concat(name, chr(9), 'has ', coalesce(n, 0), ' friends') AS report_line
FROM (SELECT page_id, min(name) AS name FROM people WHERE page_id IS NOT NULL GROUP BY 1)
FULL JOIN (SELECT friend_id AS page_id, count(*) AS n FROM declared WHERE friend_id IS NOT NULL GROUP BY 1)
USING (page_id)
