WITH bests AS (
    SELECT author, max(score) AS previous_best FROM stored_posts WHERE author <> '[deleted]' GROUP BY author HAVING count(score) >= 3
)
SELECT post_id, author, previous_best, max(score) AS peak_score, min(extracted_time) AS first_beaten_at
FROM post_extracts JOIN bests USING (author)
WHERE score > previous_best AND post_id NOT IN (SELECT post_id FROM stored_posts)
GROUP BY ALL
