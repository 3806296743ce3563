-- The numbers of friendship rows and profile rows.
SELECT (SELECT count(*) FROM friendships) AS friendship_rows, (SELECT count(*) FROM profiles) AS profile_rows
