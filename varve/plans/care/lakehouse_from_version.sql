-- uses: sightings, checked, after_stored, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, domain,
    CASE WHEN is_self THEN 'text' WHEN is_video THEN 'video' ELSE 'Others' END AS format,
    url, created_utc, selftext, extracted_time
FROM written
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
