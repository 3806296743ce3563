-- Whether each pair in contact is a friendship, a visit, or both.
SELECT person_id, page_id, coalesce(declared, false) AS declared, coalesce(visited, false) AS visited
FROM (SELECT DISTINCT person_id, friend_id AS page_id, true AS declared FROM friendships)
FULL JOIN (SELECT DISTINCT by_who AS person_id, what_page AS page_id, true AS visited FROM access_log)
USING (person_id, page_id)
WHERE person_id IS NOT NULL AND page_id IS NOT NULL
