SELECT * FROM post_extracts
