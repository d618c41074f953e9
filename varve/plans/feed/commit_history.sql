-- uses: states
WITH versions AS (
    SELECT _commit_version, max(_commit_timestamp) AS committed_at, count(*) FILTER (_change_type = 'insert') AS inserts,
        count(*) FILTER (_change_type = 'update_postimage') AS updates, count(*) FILTER (_change_type = 'delete') AS deletes
    FROM (SELECT DISTINCT * FROM post_changes) GROUP BY ALL
)
SELECT v.*, count(post_id) AS live_posts, coalesce(sum(score), 0)::BIGINT AS live_score
FROM versions v LEFT JOIN (FROM states WHERE present) s ON s._commit_version <= v._commit_version AND v._commit_version < ended
GROUP BY ALL
