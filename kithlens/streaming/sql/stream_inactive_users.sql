-- The people whose last access is five days old or more.
SELECT by_who AS person_id, greatest(max(access_time), 0) AS last_time, 1000000 - last_time AS idle_seconds
FROM access_log WHERE by_who IS NOT NULL GROUP BY 1 HAVING max(access_time) <= 568000
