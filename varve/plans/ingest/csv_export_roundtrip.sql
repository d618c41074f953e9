SELECT nullif(post_id, '') AS post_id, nullif(title, '') AS title, nullif(author, '') AS author, score, upvote_ratio,
    comments, nullif(flair, '') AS flair,
    CASE is_video WHEN true THEN 'True' WHEN false THEN 'False' END AS is_video,
    CASE is_self WHEN true THEN 'True' WHEN false THEN 'False' END AS is_self,
    nullif(domain, '') AS domain, nullif(url, '') AS url,
    strftime(timezone('UTC', created_utc), '%Y-%m-%d %H:%M:%S') AS created_utc,
    nullif(selftext, '') AS selftext, extracted_time
FROM stored_posts
