SELECT post_id, extracted_time, line_id, batch_no, score, upvote_ratio, comments
FROM post_extracts WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id, extracted_time ORDER BY batch_no, line_id) = 1
