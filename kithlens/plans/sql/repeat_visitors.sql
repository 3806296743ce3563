-- The people who opened some page more than once.
WITH visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS by_who,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS what_page
    FROM access_lines
)
SELECT by_who AS person_id, count(*) AS accesses, count(DISTINCT what_page) AS distinct_pages,
       concat(by_who, chr(9), count(*), ', ', count(DISTINCT what_page)) AS report_line
FROM visits WHERE by_who IS NOT NULL AND what_page IS NOT NULL
GROUP BY 1 HAVING count(*) <> count(DISTINCT what_page)
