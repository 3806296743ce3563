-- Of the people first seen on a day, the number and share seen on each later one.
WITH timed AS (
    SELECT by_who, what_page, floor(access_time / 86400)::BIGINT AS access_day
    FROM access_log WHERE access_time IS NOT NULL
), cohorts AS (
    SELECT by_who, min(access_day) AS cohort_day, count(*) OVER (PARTITION BY min(access_day)) AS cohort_size
    FROM timed WHERE by_who IS NOT NULL GROUP BY 1
)
SELECT cohort_day, access_day - cohort_day AS day_offset, count(DISTINCT by_who) AS people, cohort_size,
       count(DISTINCT by_who) / cohort_size AS retention
FROM timed JOIN cohorts USING (by_who) GROUP BY 1, 2, 4
