-- uses: each_line, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, line_id, write_no - 1 AS updates
FROM written WHERE is_final
