SELECT flair, sum(sign)::BIGINT AS posts, sum(sign * coalesce(score, 0))::BIGINT AS score_sum,
    sum(sign * coalesce(comments, 0))::BIGINT AS comments_sum
FROM (
    SELECT DISTINCT *,
        CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
             WHEN _change_type IN ('delete', 'update_preimage') THEN -1 END::BIGINT AS sign
    FROM post_changes
)
WHERE sign IS NOT NULL GROUP BY flair
