-- The friendships that never led to a visit.
SELECT person_id, friend_id FROM friendships WHERE person_id IS NOT NULL AND friend_id IS NOT NULL
EXCEPT SELECT by_who, what_page FROM access_log
