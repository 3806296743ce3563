-- The people whose declared friendships exceed the mean, with their names.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id
    FROM friendship_lines
), people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           nullif(split_part(raw_line, ',', 2), '') AS name
    FROM profile_lines
), famous AS (
    SELECT person_id, count(*) AS friend_count FROM declared WHERE person_id IS NOT NULL GROUP BY 1
    HAVING count(*) > (SELECT count(person_id) FROM declared)
                    / (SELECT nullif(count(*), 0) FROM profile_lines WHERE raw_line <> '')
)
SELECT person_id, name, friend_count, concat(name, chr(9), friend_count) AS report_line
FROM famous LEFT JOIN (SELECT page_id AS person_id, min(name) AS name FROM people GROUP BY 1) USING (person_id)
