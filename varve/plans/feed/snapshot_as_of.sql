-- uses: states
WITH wanted AS (
    SELECT max(_commit_version) AS version FROM post_changes WHERE _commit_timestamp <= TIMESTAMPTZ '2026-03-08 00:00:00+00'
)
SELECT post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time, load_time, update_time, _commit_version AS written_version
FROM states JOIN wanted ON _commit_version <= version AND version < ended
WHERE present
