-- Profile lines per country code.
WITH people AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS country_code
    FROM profile_lines
)
SELECT country_code, count(*) AS page_count, concat(country_code, chr(9), count(*)) AS report_line
FROM people WHERE country_code IS NOT NULL GROUP BY 1
