arrived AS (SELECT * FROM post_extracts)
