-- uses: sightings, checked, batch_latest_passing, merged
SELECT post_id, raw_rows, score, upvote_ratio, comments, extracted_time
FROM written JOIN (SELECT post_id, count(*) AS raw_rows FROM checked WHERE NOT failing GROUP BY ALL) USING (post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
