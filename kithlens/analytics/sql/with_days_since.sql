-- Every visitor's latest access time and the days since.
SELECT by_who AS person_id, greatest(max(access_time), 0) AS last_time,
       floor((1000000 - last_time)::DOUBLE / 60 / 60 / 24 * 100 + 0.5) / 100 AS days_since_access
FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY 1
