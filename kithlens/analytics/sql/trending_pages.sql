-- Per day, the eight pages that gained most since yesterday.
WITH timed AS (
    SELECT by_who, what_page, floor(access_time / 86400)::BIGINT AS access_day
    FROM access_log WHERE access_time IS NOT NULL
), daily AS (
    SELECT access_day, what_page AS page_id, count(*) AS n FROM timed WHERE what_page IS NOT NULL GROUP BY 1, 2
), rises AS (
    SELECT today.access_day, today.page_id, today.n AS accesses, coalesce(yesterday.n, 0) AS previous_accesses,
           accesses - previous_accesses AS gain
    FROM daily today
    LEFT JOIN daily yesterday ON yesterday.page_id = today.page_id AND yesterday.access_day = today.access_day - 1
)
SELECT access_day, (row_number() OVER (PARTITION BY access_day ORDER BY gain DESC, page_id))::INTEGER AS place,
       page_id, accesses, previous_accesses, gain
FROM rises WHERE gain > 0 QUALIFY place <= 8
