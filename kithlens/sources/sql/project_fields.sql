-- The visitor and time of every access line.
SELECT line_id,
       try_cast(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS BIGINT) AS by_who,
       try_cast(regexp_extract(split_part(raw_line, ',', 5), '^[+-]?[0-9]+$') AS BIGINT) AS access_time
FROM access_lines
