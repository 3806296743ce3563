-- The lines of all delivered files.
SELECT file_name, line_id, raw_line FROM profile_lines
UNION ALL SELECT file_name, line_id, raw_line FROM friendship_lines
UNION ALL SELECT file_name, line_id, raw_line FROM access_lines
