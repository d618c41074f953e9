-- uses: fetches
WITH places AS (
    SELECT fetch_id, community, fetched_at, json_extract_string(post, '$.id') AS id, min(place) AS place
    FROM entries WHERE http_status < 400 AND id IS NOT NULL GROUP BY ALL
),
pages AS (
    SELECT fetch_id, community, count(*) AS posts, lag(fetch_id) OVER w AS previous_fetch_id, lag(count(*)) OVER w AS previous_posts
    FROM places GROUP BY fetch_id, community, fetched_at
    WINDOW w AS (PARTITION BY community ORDER BY fetched_at, fetch_id)
)
SELECT p.fetch_id, p.community, previous_fetch_id, (posts - count(was.id))::INTEGER AS entered,
    (previous_posts - count(was.id))::INTEGER AS dropped, count(was.id)::INTEGER AS stayed,
    avg(abs(cur.place - was.place)) AS mean_move
FROM pages p
JOIN places cur ON cur.fetch_id = p.fetch_id
LEFT JOIN places was ON was.fetch_id = previous_fetch_id AND was.id = cur.id
WHERE previous_fetch_id IS NOT NULL
GROUP BY p.fetch_id, p.community, previous_fetch_id, posts, previous_posts
