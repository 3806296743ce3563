-- The people who have been idle for five days or more.
WITH visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS by_who,
           try_cast(regexp_extract(split_part(raw_line, ',', 5), '^[+-]?[0-9]+$') AS BIGINT) AS access_time
    FROM access_lines
), idle AS (
    SELECT by_who AS person_id, 1000000 - greatest(max(access_time), 0) AS seconds
    FROM visits WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY 1
), gone AS (
    SELECT person_id, floor(seconds::DOUBLE / 60 / 60 / 24 * 100 + 0.5) / 100 AS days_since_access
    FROM idle WHERE seconds >= 432000
)
SELECT *, concat(person_id, chr(9), days_since_access, ' days since last access.') AS report_line FROM gone
