-- uses: records, by_position, csv_rows, checked
SELECT post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time
FROM checked WHERE NOT failing
