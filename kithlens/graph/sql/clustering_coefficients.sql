-- The triangles at each linked person, and their share of the person's neighbour pairs.
WITH links AS (
    SELECT person_id AS id, friend_id AS neighbour FROM friendships WHERE person_id <> friend_id
    UNION SELECT friend_id, person_id FROM friendships WHERE person_id <> friend_id
), corners AS (
    SELECT unnest([a.id, b.id, b.neighbour]) AS id
    FROM links a
    JOIN links b ON b.id = a.neighbour AND a.id < a.neighbour AND b.id < b.neighbour
    SEMI JOIN links c ON c.id = a.id AND c.neighbour = b.neighbour
)
SELECT id AS person_id, neighbours, coalesce(n, 0) AS triangles,
       if(neighbours > 1, triangles / (neighbours * (neighbours - 1) / 2), 0) AS coefficient
FROM (SELECT id, count(*) AS neighbours FROM links GROUP BY 1)
LEFT JOIN (SELECT id, count(*) AS n FROM corners GROUP BY 1) USING (id)
