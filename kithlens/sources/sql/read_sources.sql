-- Ids in readable friendship or access lines that no readable profile line has.
WITH parsed AS (
    SELECT source,
           [try_cast(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) FOR field IN string_split(raw_line, ',')] AS n,
           try_cast(n[4] AS INTEGER) AS code
    FROM (
        SELECT 'profile' AS source, raw_line FROM profile_lines
        UNION ALL SELECT 'friendship', raw_line FROM friendship_lines
        UNION ALL SELECT 'access', raw_line FROM access_lines
    )
), mentions AS (
    SELECT source, unnest(n[2:3]) AS id, unnest([true, false]) AS acts FROM parsed
    WHERE (source = 'friendship' AND list_count(n[2:3]) = 2)
       OR (source = 'access' AND list_count(n[2:5]) = 4 AND code IS NOT NULL)
)
SELECT id,
       count(*) FILTER (source = 'friendship' AND acts) AS as_person,
       count(*) FILTER (source = 'friendship' AND NOT acts) AS as_friend,
       count(*) FILTER (source = 'access' AND acts) AS as_visitor,
       count(*) FILTER (source = 'access' AND NOT acts) AS as_page
FROM mentions ANTI JOIN (SELECT n[1] AS id FROM parsed WHERE source = 'profile' AND code IS NOT NULL) USING (id)
GROUP BY 1
