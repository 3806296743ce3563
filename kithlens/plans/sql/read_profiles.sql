-- The profile lines that have a readable id and country code.
WITH people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           nullif(split_part(raw_line, ',', 2), '') AS name,
           nullif(split_part(raw_line, ',', 3), '') AS nationality,
           try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS country_code,
           nullif(split_part(raw_line, ',', 5), '') AS hobby
    FROM profile_lines
)
SELECT * FROM people WHERE page_id IS NOT NULL AND country_code IS NOT NULL
