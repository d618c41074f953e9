WITH cells AS (
    SELECT column_name, value, length(value) AS size, NULL::DOUBLE AS number
    FROM post_extracts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (post_id, title, author, flair, is_video, is_self, domain, url, created_utc, selftext)
    )
    UNION ALL SELECT 'score', score::VARCHAR, NULL, score FROM post_extracts
    UNION ALL SELECT 'comments', comments::VARCHAR, NULL, comments FROM post_extracts
    UNION ALL SELECT 'upvote_ratio', upvote_ratio::VARCHAR, NULL, CASE WHEN isfinite(upvote_ratio) THEN upvote_ratio END FROM post_extracts
    UNION ALL SELECT 'extracted_time', extracted_time::VARCHAR, NULL, NULL FROM post_extracts
)
SELECT column_name, count(alike) AS row_count, count(alike) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, coalesce(max(alike), 0) AS top_count,
    min(size)::INTEGER AS min_length, max(size)::INTEGER AS max_length,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (DESCRIBE SELECT * EXCLUDE (line_id, batch_no, load_time) FROM post_extracts)
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS alike FROM cells) USING (column_name)
GROUP BY column_name
