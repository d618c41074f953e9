SELECT DISTINCT post_id, _commit_version, n.score::BIGINT - o.score AS score_delta, n.comments::BIGINT - o.comments AS comments_delta,
    n.upvote_ratio - o.upvote_ratio AS ratio_delta,
    (n.title, n.author, n.flair, n.selftext) IS DISTINCT FROM (o.title, o.author, o.flair, o.selftext) AS text_changed
FROM post_changes o JOIN post_changes n USING (post_id, _commit_version)
WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage'
