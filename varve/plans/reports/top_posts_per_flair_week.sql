SELECT date_trunc('week', timezone('UTC', created_utc))::DATE AS week_start, flair,
    (row_number() OVER (PARTITION BY week_start, flair ORDER BY score DESC, comments DESC NULLS LAST, post_id))::INTEGER AS rank,
    post_id, title, author, score, comments
FROM stored_posts WHERE created_utc IS NOT NULL AND score IS NOT NULL
QUALIFY rank <= 10
