-- The people whose declared friendships exceed the mean per profile line.
WITH declared AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS person_id
    FROM friendship_lines
), famous AS (
    SELECT person_id, count(*) AS friend_count FROM declared WHERE person_id IS NOT NULL GROUP BY 1
    HAVING count(*) > (SELECT count(person_id) FROM declared)
                    / (SELECT nullif(count(*), 0) FROM profile_lines WHERE raw_line <> '')
)
SELECT *, concat(person_id, chr(9), 'is famous and happy with ', friend_count, ' friends') AS report_line
FROM famous
