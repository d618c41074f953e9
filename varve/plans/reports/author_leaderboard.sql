WITH flairs AS (SELECT author, flair, count(*) AS uses FROM stored_posts WHERE flair IS NOT NULL GROUP BY ALL),
usual AS (SELECT author, first(flair ORDER BY uses DESC, flair) AS top_flair FROM flairs GROUP BY author)
SELECT author, count(*) AS posts, coalesce(sum(score), 0)::BIGINT AS score_sum, coalesce(sum(comments), 0)::BIGINT AS comments_sum,
    rank() OVER (ORDER BY coalesce(sum(score), 0) DESC) AS rank,
    first(post_id ORDER BY score DESC NULLS LAST, post_id) AS best_post_id, top_flair
FROM stored_posts LEFT JOIN usual USING (author)
WHERE author <> '[deleted]' GROUP BY author, top_flair
