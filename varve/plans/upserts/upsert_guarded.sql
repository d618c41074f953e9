-- uses: sightings, checked, batch_latest
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY batch_no NULLS FIRST) AS turn
    FROM (
        SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, NULL AS batch_no FROM stored_posts
        UNION ALL SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, batch_no FROM candidates
    )
),
held AS (
    SELECT post_id, turn, turn AS stored_turn FROM turns WHERE turn = 1
    UNION ALL
    SELECT seen.post_id, seen.turn,
        CASE WHEN coalesce(seen.extracted_time, '-infinity') >= coalesce(was.extracted_time, '-infinity')
                  AND (seen.score, seen.comments, seen.upvote_ratio) IS DISTINCT FROM (was.score, was.comments, was.upvote_ratio)
             THEN seen.turn ELSE was.turn END
    FROM held
    JOIN turns seen ON seen.post_id = held.post_id AND seen.turn = held.turn + 1
    JOIN turns was ON was.post_id = held.post_id AND was.turn = held.stored_turn
)
SELECT post_id, title, author, score, upvote_ratio, comments, flair, extracted_time, updates
FROM turns
JOIN (SELECT post_id, max(stored_turn) AS turn, count(DISTINCT stored_turn) - 1 AS updates FROM held GROUP BY post_id) USING (post_id, turn)
