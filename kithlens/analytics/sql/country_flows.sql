-- Friendships and accesses from each country to each other.
WITH countries AS (
    SELECT page_id AS id, min(country_code) AS country_code FROM profiles GROUP BY 1
), feed AS (
    SELECT person_id, friend_id AS page_id, false AS is_access FROM friendships
    UNION ALL SELECT by_who, what_page, true FROM access_log
)
SELECT origin.country_code AS from_country, target.country_code AS to_country,
       count(*) FILTER (NOT is_access) AS friendship_count, count(*) FILTER (is_access) AS accesses
FROM feed
LEFT JOIN countries origin ON origin.id = person_id
LEFT JOIN countries target ON target.id = page_id
GROUP BY 1, 2
