-- The candidates merged one after another into an empty table: the rows that get written, numbered per post.
turns AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY batch_no) AS turn FROM candidates),
held AS (
    SELECT post_id, turn, turn AS stored_turn FROM turns WHERE turn = 1
    UNION ALL
    SELECT seen.post_id, seen.turn,
        CASE WHEN seen.score <> was.score OR seen.comments <> was.comments OR seen.upvote_ratio <> was.upvote_ratio
             THEN seen.turn ELSE was.turn END
    FROM held
    JOIN turns seen ON seen.post_id = held.post_id AND seen.turn = held.turn + 1
    JOIN turns was ON was.post_id = held.post_id AND was.turn = held.stored_turn
),
written AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY turn) AS write_no,
        turn = max(turn) OVER (PARTITION BY post_id) AS is_final
    FROM turns WHERE (post_id, turn) IN (SELECT post_id, stored_turn FROM held)
)
