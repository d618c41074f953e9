-- The stored posts as the first batch, and then each post's latest row in each batch from number 6 on.
candidates AS (
    SELECT post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self, domain, url, created_utc,
        selftext, extracted_time, 0::BIGINT AS batch_no
    FROM stored_posts
    UNION ALL
    SELECT post_id, title, author, score, upvote_ratio, comments, flair, typed_video, typed_self, domain, url,
        typed_created, selftext, extracted_time, batch_no
    FROM checked WHERE post_id IS NOT NULL AND batch_no >= 6
    QUALIFY row_number() OVER (PARTITION BY post_id, batch_no ORDER BY extracted_time DESC NULLS LAST, line_id DESC) = 1
)
