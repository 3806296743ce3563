-- All profile rows of the people who lost interest.
SELECT page_id, name, nationality, country_code, hobby FROM profiles
WHERE page_id IN (SELECT by_who FROM access_log GROUP BY 1 HAVING max(access_time) <= 568000)
