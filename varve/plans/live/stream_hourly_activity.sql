SELECT time_bucket(INTERVAL 1 HOUR, extracted_time, 'UTC') AS window_start, flair, count(DISTINCT line_id) AS sightings,
    count(DISTINCT post_id) AS posts, max(score) AS max_score
FROM post_extracts WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL GROUP BY ALL
