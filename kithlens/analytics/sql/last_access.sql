-- Every visitor's latest access time, never below 0.
SELECT by_who AS person_id, greatest(max(access_time), 0) AS last_time
FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY 1
