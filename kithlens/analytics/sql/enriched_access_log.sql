-- Every access with its visitor's and its page owner's name and nationality.
WITH identities AS (
    SELECT page_id, name, nationality FROM profiles
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY name NULLS LAST, nationality NULLS LAST) = 1
)
SELECT access_id, by_who, what_page, access_type, access_time,
       v.name AS visitor_name, v.nationality AS visitor_nationality,
       o.name AS owner_name, o.nationality AS owner_nationality
FROM access_log
LEFT JOIN identities v ON v.page_id = by_who
LEFT JOIN identities o ON o.page_id = what_page
