-- The friendship lines that have two readable ends.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS friendship_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS friend_id,
           nullif(split_part(raw_line, ',', 4), '') AS detail
    FROM friendship_lines
)
SELECT * FROM declared WHERE person_id IS NOT NULL AND friend_id IS NOT NULL
