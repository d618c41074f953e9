-- uses: states
WITH posts AS (
    SELECT *, (post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time) AS content
    FROM states WHERE present
)
SELECT post_id, CASE WHEN o.post_id IS NULL THEN 'insert' WHEN n.post_id IS NULL THEN 'delete' ELSE 'update' END AS net_change,
    o.score AS old_score, n.score AS new_score, o.comments AS old_comments, n.comments AS new_comments,
    o.flair AS old_flair, n.flair AS new_flair
FROM (FROM posts WHERE _commit_version <= 4 AND ended > 4) o FULL JOIN (FROM posts WHERE ended = 1e18) n USING (post_id)
WHERE o.content IS DISTINCT FROM n.content
