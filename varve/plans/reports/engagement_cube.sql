SELECT ['flair_format', 'flair', 'format', 'total'][grouping(flair, format) + 1] AS level, flair, format,
    count(*) AS posts, count(DISTINCT author) AS authors, coalesce(sum(score), 0)::BIGINT AS score_sum,
    coalesce(sum(comments), 0)::BIGINT AS comments_sum, avg(upvote_ratio) AS mean_ratio, median(score::DOUBLE) AS median_score
FROM (SELECT *, CASE WHEN is_self THEN 'text' WHEN is_video THEN 'video' ELSE 'Others' END AS format FROM stored_posts)
GROUP BY CUBE (flair, format)
