WITH gaps AS (
    SELECT *, epoch_us(extracted_time) - lag(epoch_us(extracted_time)) OVER (PARTITION BY post_id ORDER BY extracted_time) AS gap
    FROM post_extracts WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL
)
SELECT post_id, min(extracted_time) AS first_seen, max(extracted_time) AS last_seen, count(DISTINCT line_id) AS sightings,
    max(score) AS max_score
FROM (SELECT *, count(*) FILTER (gap > 6 * 3600000000) OVER (PARTITION BY post_id ORDER BY extracted_time) AS stay FROM gaps)
GROUP BY post_id, stay
