-- uses: fetches
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS entries, count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field IN ('id', 'title', 'author', 'score', 'upvote_ratio', 'num_comments', 'link_flair_text', 'is_video', 'is_self',
              'domain', 'url', 'created_utc', 'selftext') AS is_read
FROM (SELECT *, json_type(post, '/' || field) AS kind FROM (SELECT *, unnest(json_keys(post)) AS field FROM entries))
GROUP BY 1, 2
