-- The sightings twice: all of them under ids that begin with +, and all but batch 6 under ids that begin with -.
arrived AS (
    SELECT * REPLACE ('+' || post_id AS post_id) FROM post_extracts
    UNION ALL SELECT * REPLACE ('-' || post_id AS post_id) FROM post_extracts WHERE batch_no <> 6
)
