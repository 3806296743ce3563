-- Accesses per page over all delivered files.
WITH visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS what_page
    FROM access_lines
)
SELECT what_page AS page_id, count(*) AS accesses FROM visits WHERE what_page IS NOT NULL GROUP BY 1
