-- uses: sightings, checked, batch_latest
WITH sides AS (
    SELECT batch_no, author, flair, domain, true AS is_load FROM candidates
    UNION ALL SELECT unnest((SELECT list(DISTINCT batch_no) FROM candidates)), author, flair, domain, false FROM stored_posts
),
counts AS (
    SELECT batch_no, column_name, value, count(*) FILTER (is_load) AS loaded, count(*) FILTER (NOT is_load) AS known,
        sum(count(*) FILTER (is_load)) OVER (PARTITION BY batch_no, column_name) AS posts
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (author, flair, domain))
    GROUP BY batch_no, column_name, value
)
SELECT batch_no, column_name, posts::BIGINT AS posts,
    sum(abs(loaded / posts - known / (SELECT nullif(count(*), 0) FROM stored_posts))) / 2 AS distance,
    count(value) FILTER (known = 0) AS new_values
FROM counts GROUP BY batch_no, column_name, posts
