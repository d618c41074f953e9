-- uses: sightings, checked, latest
WITH actions AS (
    SELECT post_id,
        CASE WHEN s.post_id IS NULL THEN 'inserted' WHEN l.post_id IS NULL THEN 'untouched'
             WHEN s.score <> l.score OR s.comments <> l.comments OR s.upvote_ratio <> l.upvote_ratio THEN 'updated'
             ELSE 'unchanged' END AS action
    FROM stored_posts s FULL JOIN latest l USING (post_id)
)
SELECT * EXCLUDE (update_time) FROM stored_posts JOIN actions USING (post_id) WHERE action IN ('untouched', 'unchanged')
UNION ALL
SELECT post_id, title, author, score, upvote_ratio, comments, flair, typed_video AS is_video, typed_self AS is_self,
    domain, url, typed_created AS created_utc, selftext, extracted_time, load_time, action
FROM latest JOIN actions USING (post_id) WHERE action IN ('inserted', 'updated')
