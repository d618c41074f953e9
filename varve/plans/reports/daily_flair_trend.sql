WITH posts AS (SELECT *, timezone('UTC', created_utc)::DATE AS created_day FROM stored_posts WHERE flair IS NOT NULL),
calendar AS (
    SELECT flair, unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY))::DATE AS created_day
    FROM posts GROUP BY flair
)
SELECT flair, created_day, count(post_id) AS posts, coalesce(sum(score), 0)::BIGINT AS score_sum,
    sum(count(post_id)) OVER (PARTITION BY flair ORDER BY created_day ROWS 6 PRECEDING) / 7 AS posts_7d_mean,
    (sum(count(post_id)) OVER (PARTITION BY flair ORDER BY created_day))::BIGINT AS posts_to_date
FROM calendar LEFT JOIN posts USING (flair, created_day)
GROUP BY flair, created_day
