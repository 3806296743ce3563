-- Friendship and access lines, told apart by whether the fourth field is a 32-bit integer.
WITH feed AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS code
    FROM (SELECT raw_line FROM friendship_lines UNION ALL SELECT raw_line FROM access_lines)
)
SELECT if(code IS NULL, 'friendship', 'access') AS kind, person_id, page_id
FROM feed WHERE person_id IS NOT NULL AND page_id IS NOT NULL
