-- All friendships and accesses as one feed.
SELECT person_id, friend_id AS page_id, false AS is_access FROM friendships
UNION ALL SELECT by_who, what_page, true FROM access_log
