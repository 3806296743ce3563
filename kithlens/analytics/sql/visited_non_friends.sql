-- Visits between people of whom neither declared the other.
SELECT by_who AS person_id, what_page AS page_id, count(*) AS accesses
FROM access_log
WHERE by_who <> what_page
  AND NOT EXISTS (SELECT 1 FROM friendships f WHERE f.person_id = by_who AND f.friend_id = what_page)
  AND NOT EXISTS (SELECT 1 FROM friendships f WHERE f.friend_id = by_who AND f.person_id = what_page)
GROUP BY 1, 2
