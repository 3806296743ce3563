-- The visitors whose latest access is five days old or more.
SELECT by_who AS person_id, greatest(max(access_time), 0) AS last_time
FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY 1
HAVING last_time <= 568000
