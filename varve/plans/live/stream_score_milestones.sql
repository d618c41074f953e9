SELECT post_id, milestone, batch_no, extracted_time, score
FROM (SELECT *, unnest([100, 1000, 10000]) AS milestone FROM post_extracts)
WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL AND score >= milestone
QUALIFY row_number() OVER (PARTITION BY post_id, milestone ORDER BY batch_no, extracted_time, line_id) = 1
