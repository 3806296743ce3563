-- The friendships that never led to a visit.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS friend_id
    FROM friendship_lines
), visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS by_who,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS what_page
    FROM access_lines
)
SELECT person_id, friend_id, concat(person_id, chr(9), friend_id) AS report_line
FROM (SELECT * FROM declared EXCEPT SELECT * FROM visits)
WHERE person_id IS NOT NULL AND friend_id IS NOT NULL
