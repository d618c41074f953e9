-- uses: evolving, checked, batch_latest_passing, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, awards, badges,
    clean_awards, raw_award_rows
FROM written
JOIN (SELECT post_id, awards AS clean_awards FROM written WHERE is_final) USING (post_id)
JOIN (SELECT post_id, count(awards) AS raw_award_rows FROM checked WHERE NOT failing GROUP BY ALL) USING (post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
