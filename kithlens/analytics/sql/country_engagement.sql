-- Active, inactive and never-seen people per country, and their accesses.
WITH countries AS (
    SELECT page_id AS id, min(country_code) AS country_code FROM profiles GROUP BY 1
), browsing AS (
    SELECT by_who AS id, count(*) AS n, max(access_time) AS last_time FROM access_log GROUP BY 1
)
SELECT country_code, count(*) AS people,
       count(*) FILTER (last_time > 568000) AS active,
       count(*) FILTER (last_time <= 568000) AS inactive,
       count(*) FILTER (last_time IS NULL) AS never_seen,
       coalesce(sum(n), 0)::BIGINT AS accesses
FROM countries LEFT JOIN browsing USING (id) GROUP BY 1
