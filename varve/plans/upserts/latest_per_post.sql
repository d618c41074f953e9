-- uses: sightings, checked, latest
SELECT line_id, batch_no, post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time, sightings
FROM latest JOIN (SELECT post_id, count(DISTINCT line_id) AS sightings FROM post_extracts GROUP BY ALL) USING (post_id)
