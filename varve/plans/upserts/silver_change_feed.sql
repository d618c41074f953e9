-- uses: sightings, checked, batch_latest, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time,
    CASE write_no WHEN 1 THEN 'insert' ELSE 'update_postimage' END AS _change_type, batch_no AS _commit_version
FROM written
UNION ALL
SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time,
    'update_preimage', lead(batch_no) OVER (PARTITION BY post_id ORDER BY batch_no)
FROM written QUALIFY NOT is_final
