-- Each hour's eight most visited pages.
WITH hourly AS (
    SELECT floor(access_time / 3600)::BIGINT * 3600 AS hour_start, what_page AS page_id, count(*) AS accesses
    FROM access_log WHERE what_page IS NOT NULL AND access_time IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY accesses DESC, page_id))::INTEGER AS place,
       page_id, accesses
FROM hourly QUALIFY place <= 8
