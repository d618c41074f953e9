-- uses: states
WITH cut AS (SELECT max(_commit_version) - 3 AS horizon FROM post_changes)
SELECT post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time, load_time, update_time,
    'insert' AS _change_type, horizon AS _commit_version
FROM states JOIN cut ON _commit_version <= horizon AND horizon < ended WHERE present
UNION ALL
SELECT DISTINCT * EXCLUDE (_commit_timestamp, horizon) FROM post_changes JOIN cut ON _commit_version > horizon
