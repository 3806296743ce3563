-- Accesses per visitor country in one-hour windows that start every 15 minutes.
WITH countries AS (
    SELECT page_id AS id, min(country_code) AS country_code FROM profiles GROUP BY 1
), windowed AS (
    SELECT (floor(access_time / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start, country_code
    FROM access_log LEFT JOIN countries ON id = by_who WHERE access_time IS NOT NULL
)
SELECT window_start, country_code, count(*) AS accesses FROM windowed GROUP BY 1, 2
