SELECT step, step * row_count AS row_count, posts, (step * score_sum)::BIGINT AS score_sum,
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE stored_posts)) AS column_names,
    'timestamp' AS created_type
FROM (
    SELECT unnest([1, 2]) AS step, count(*) AS row_count, count(DISTINCT post_id) AS posts, coalesce(sum(score), 0) AS score_sum
    FROM stored_posts
)
UNION ALL
SELECT 3, count(*), count(DISTINCT post_id), coalesce(sum(score), 0)::BIGINT,
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE post_extracts)), 'string'
FROM post_extracts
