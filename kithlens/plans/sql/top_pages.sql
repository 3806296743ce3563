-- The owners of the eight most accessed pages.
WITH visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS what_page
    FROM access_lines
), people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
           nullif(split_part(raw_line, ',', 2), '') AS name,
           nullif(split_part(raw_line, ',', 3), '') AS nationality
    FROM profile_lines
), owners AS (
    SELECT page_id, name, nationality, concat(name, ' from ', nationality) AS described
    FROM people WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY name NULLS LAST, nationality NULLS LAST) = 1
), counts AS (
    SELECT what_page AS page_id, count(*) AS n FROM visits WHERE what_page IS NOT NULL GROUP BY 1
)
SELECT page_id, name, nationality, concat(page_id, chr(9), described) AS report_line
FROM counts LEFT JOIN owners USING (page_id)
ORDER BY n DESC, page_id LIMIT 8
