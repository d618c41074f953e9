-- uses: states
SELECT post_id, title, author, score, upvote_ratio, comments, flair, domain,
    CASE WHEN is_self THEN 'text' WHEN is_video THEN 'video' ELSE 'Others' END AS format,
    url, created_utc, selftext, extracted_time
FROM states WHERE present AND ended = 1e18
