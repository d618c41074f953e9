WITH RECURSIVE edges AS (
    SELECT c.post_id, p.post_id AS parent_id
    FROM stored_posts c JOIN stored_posts p ON c.url = 'https://forum.example/p/' || p.post_id AND c.post_id <> p.post_id
),
descent AS (
    SELECT post_id, parent_id AS root_id, 1 AS depth FROM edges WHERE parent_id NOT IN (SELECT post_id FROM edges)
    UNION ALL
    SELECT e.post_id, root_id, depth + 1 FROM descent d JOIN edges e ON e.parent_id = d.post_id
)
SELECT * FROM edges LEFT JOIN descent USING (post_id)
