SELECT post_id, count(*) AS rows_received, min(batch_no) AS first_version, max(batch_no) AS last_version,
    max(extracted_time) AS last_extracted
FROM post_extracts WHERE batch_no >= 4 AND post_id IS NOT NULL GROUP BY post_id
