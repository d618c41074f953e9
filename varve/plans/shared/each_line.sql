-- Every distinct timed sighting as a batch of its own, in extraction order.
candidates AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY extracted_time, line_id) AS batch_no)
    FROM (SELECT DISTINCT * EXCLUDE (selftext) FROM post_extracts WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL)
)
