-- Each visitor's busiest minute.
WITH rates AS (
    SELECT by_who AS person_id,
           count(*) OVER (PARTITION BY by_who ORDER BY access_time RANGE 59 PRECEDING) AS peak_accesses,
           access_time AS peak_time,
           count(*) OVER (PARTITION BY by_who) AS accesses
    FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL
)
SELECT * FROM rates QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY peak_accesses DESC, peak_time) = 1
