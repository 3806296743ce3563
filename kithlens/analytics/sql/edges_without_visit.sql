-- The friendship rows that no access matches.
SELECT friendship_id, person_id, friend_id, detail FROM friendships
WHERE NOT EXISTS (SELECT 1 FROM access_log WHERE by_who = person_id AND what_page = friend_id)
