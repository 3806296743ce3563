-- Profile rows and people per cleaned nationality and hobby, with subtotals.
SELECT nationality, hobby, count(*) AS page_count, count(DISTINCT page_id) AS people
FROM (
    SELECT page_id,
           coalesce(nullif(lower(trim(nationality, ' ')), ''), 'unknown') AS nationality,
           coalesce(nullif(lower(trim(hobby, ' ')), ''), 'unknown') AS hobby
    FROM profiles
)
GROUP BY CUBE (nationality, hobby)
