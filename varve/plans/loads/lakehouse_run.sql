-- uses: records, by_position, csv_rows, checked, batch_latest_passing, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, domain,
    CASE WHEN typed_self THEN 'text' WHEN typed_video THEN 'video' ELSE 'Others' END AS format,
    url, typed_created AS created_utc, selftext, extracted_time
FROM written
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
