-- The readable access lines with their day.
WITH visits AS (
    SELECT try_cast(regexp_extract(split_part(raw_line, ',', 1), '^[+-]?[0-9]+$') AS BIGINT) AS access_id,
           try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS by_who,
           try_cast(regexp_extract(split_part(raw_line, ',', 3), '^[+-]?[0-9]+$') AS BIGINT) AS what_page,
           try_cast(regexp_extract(split_part(raw_line, ',', 4), '^[+-]?[0-9]+$') AS INTEGER) AS access_type,
           try_cast(regexp_extract(split_part(raw_line, ',', 5), '^[+-]?[0-9]+$') AS BIGINT) AS access_time
    FROM access_lines
)
SELECT *, floor(access_time / 86400)::BIGINT AS access_day FROM visits
WHERE by_who IS NOT NULL AND what_page IS NOT NULL AND access_type IS NOT NULL AND access_time IS NOT NULL
