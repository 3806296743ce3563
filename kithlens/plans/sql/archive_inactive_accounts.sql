-- Every row of the three tables, and whether it names someone who has been idle for five days.
WITH inactive AS (
    SELECT by_who FROM access_log WHERE by_who IS NOT NULL GROUP BY by_who HAVING max(access_time) <= 568000
)
SELECT *, coalesce(person_id IN (FROM inactive) OR other_id IN (FROM inactive), false) AS archived
FROM (
    SELECT 'profiles' AS source, page_id AS record_id, page_id AS person_id, NULL::BIGINT AS other_id FROM profiles
    UNION ALL SELECT 'friendships', friendship_id, person_id, friend_id FROM friendships
    UNION ALL SELECT 'access_log', access_id, by_who, what_page FROM access_log
)
