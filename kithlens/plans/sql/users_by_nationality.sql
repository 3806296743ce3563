-- Name and hobby on every profile line whose nationality is the padded word British.
WITH people AS (
    SELECT nullif(split_part(raw_line, ',', 2), '') AS name,
           nullif(split_part(raw_line, ',', 3), '') AS nationality,
           nullif(split_part(raw_line, ',', 5), '') AS hobby
    FROM profile_lines
)
SELECT nationality, name, hobby, concat(nationality, chr(9), name, ', ', hobby) AS report_line
FROM people WHERE nationality = 'British   '
