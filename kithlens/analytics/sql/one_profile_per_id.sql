-- Each id's smallest profile, with its numbers of rows and versions.
SELECT page_id, name, nationality, country_code, hobby,
       (sum(count(*)) OVER (PARTITION BY page_id))::BIGINT AS row_count,
       count(*) OVER (PARTITION BY page_id) AS versions
FROM profiles GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY name NULLS LAST, nationality NULLS LAST, country_code NULLS LAST, hobby NULLS LAST
) = 1
