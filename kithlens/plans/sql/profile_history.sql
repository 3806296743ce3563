-- Each readable profile line that differs from the person's line before it.
WITH people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           nullif(split_part(raw_line, ',', 2), '') AS name,
           nullif(split_part(raw_line, ',', 3), '') AS nationality,
           try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS country_code,
           nullif(split_part(raw_line, ',', 5), '') AS hobby,
           line_id
    FROM profile_lines
), starts AS (
    SELECT *, [name, nationality, country_code::VARCHAR, hobby] AS profile
    FROM people WHERE page_id IS NOT NULL AND country_code IS NOT NULL
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY page_id ORDER BY line_id)
)
SELECT page_id, (row_number() OVER in_order)::INTEGER AS version, name, nationality, country_code, hobby,
       line_id AS from_line, lead(line_id) OVER in_order AS to_line
FROM starts
WINDOW in_order AS (PARTITION BY page_id ORDER BY line_id)
