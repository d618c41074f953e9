SELECT post_id, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (is_raw AND exposed) AS raw_rows_changed,
    count(*) FILTER (NOT is_raw) AS clean_rows, count(*) FILTER (NOT is_raw AND exposed) AS clean_rows_changed
FROM (
    SELECT *, author IS DISTINCT FROM '[deleted]' OR selftext IS DISTINCT FROM '[deleted]' AS exposed
    FROM (
        SELECT post_id, author, selftext, true AS is_raw FROM post_extracts
        UNION ALL SELECT post_id, author, selftext, false FROM stored_posts
    )
)
WHERE post_id IS NOT NULL GROUP BY post_id HAVING bool_or(author = '[deleted]')
