-- The sightings without the authors and bodies of withdrawn posts.
arrived AS (
    SELECT * EXCLUDE (withdrawn)
        REPLACE (if(withdrawn, '[deleted]', author) AS author, if(withdrawn, '[deleted]', selftext) AS selftext)
    FROM (
        SELECT *, post_id IS NOT NULL AND bool_or(author = '[deleted]') OVER (PARTITION BY post_id) AS withdrawn
        FROM post_extracts
    )
)
