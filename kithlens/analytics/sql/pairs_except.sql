-- The declared pairs that are not among the visited pairs.
SELECT person_id, friend_id FROM friendships WHERE person_id IS NOT NULL AND friend_id IS NOT NULL
EXCEPT SELECT by_who, what_page FROM access_log
