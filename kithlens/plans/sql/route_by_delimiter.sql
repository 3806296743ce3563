-- Profile lines and friend-count lines, told apart by whether they hold a comma.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS friend_id
    FROM friendship_lines
), feed AS (
    SELECT raw_line FROM profile_lines
    UNION ALL SELECT concat(friend_id, chr(9), count(*)) FROM declared WHERE friend_id IS NOT NULL GROUP BY friend_id
), routed AS (
    SELECT if(separator = ',', 'profile', 'count') AS kind,
           try_cast(regexp_extract(split_part(raw_line, separator, 1), '^[+-]?[0-9]+$') AS BIGINT) AS id,
           nullif(split_part(raw_line, separator, 2), '') AS payload
    FROM (SELECT raw_line, if(contains(raw_line, ','), ',', chr(9)) AS separator FROM feed)
)
SELECT * FROM routed WHERE id IS NOT NULL
