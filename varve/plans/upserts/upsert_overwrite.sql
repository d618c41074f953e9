-- uses: sightings, checked, batch_latest
SELECT * FROM (
    SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, selftext, NULL AS written_batch FROM stored_posts
    UNION ALL SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, selftext, batch_no FROM candidates
)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY written_batch DESC NULLS LAST) = 1
