-- The report lines of the people who have been idle for five days or more.
WITH idle AS (
    SELECT by_who, (1000000 - greatest(max(access_time), 0))::DOUBLE AS seconds
    FROM access_log WHERE by_who IS NOT NULL GROUP BY 1 HAVING max(access_time) <= 568000
)
SELECT concat(by_who, chr(9), floor(seconds / 60 / 60 / 24 * 100 + 0.5) / 100, ' days since last access.')
           AS report_line
FROM idle
