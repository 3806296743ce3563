-- Each delivered file's empty, short, unreadable, good and overlong lines.
WITH lines AS (
    SELECT 'profiles' AS source, *, [1, 4] AS required, 5 AS width FROM profile_lines
    UNION ALL SELECT 'friendships', *, [2, 3], 4 FROM friendship_lines
    UNION ALL SELECT 'access', *, [2, 3, 4, 5], 5 FROM access_lines
), numbers AS (
    SELECT *, [regexp_extract(field, '^[+-]?[0-9]+$') FOR field IN string_split(raw_line, ',')] AS fields
    FROM lines
), classified AS (
    SELECT source, file_name, len(fields) > width AS wide,
           CASE WHEN raw_line = '' THEN 'empty'
                WHEN len(fields) < list_max(required) THEN 'short'
                WHEN list_count([try_cast(fields[i] AS BIGINT) FOR i IN required]) < len(required) THEN 'bad'
                WHEN 4 IN required AND try_cast(fields[4] AS INTEGER) IS NULL THEN 'bad'
                ELSE 'good' END AS verdict
    FROM numbers
)
SELECT source, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict = 'short') AS short_lines,
       count(*) FILTER (verdict = 'bad') AS bad_integer_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'good' AND wide) AS wide_lines
FROM classified GROUP BY 1, 2
