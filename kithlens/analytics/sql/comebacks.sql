-- Every absence of five days or more that ended.
SELECT by_who AS person_id, lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time) AS left_time,
       access_time AS return_time, access_time - left_time AS idle_seconds, min(what_page) AS return_page
FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL
GROUP BY by_who, access_time QUALIFY idle_seconds >= 432000
