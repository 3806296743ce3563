-- Pairs of a mixed feed that have no line with a 32-bit integer in its fourth field.
WITH feed AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS friend_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS code
    FROM (SELECT raw_line FROM friendship_lines UNION ALL SELECT raw_line FROM access_lines)
)
SELECT person_id, friend_id, person_id || chr(9) || friend_id AS report_line
FROM feed WHERE person_id IS NOT NULL AND friend_id IS NOT NULL
GROUP BY person_id, friend_id HAVING count(code) = 0
