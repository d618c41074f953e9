-- uses: sightings, checked
WITH ages AS (
    SELECT post_id, min(typed_created) AS created, unnest([1, 6, 24]) AS age_hours
    FROM checked WHERE post_id IS NOT NULL AND typed_created IS NOT NULL GROUP BY post_id
)
SELECT a.post_id, age_hours, extracted_time, score, comments
FROM ages a LEFT JOIN (FROM post_extracts WHERE score IS NOT NULL) e
    ON e.post_id = a.post_id AND extracted_time BETWEEN created AND created + to_hours(age_hours)
QUALIFY row_number() OVER (PARTITION BY a.post_id, age_hours ORDER BY extracted_time DESC, line_id DESC) = 1
