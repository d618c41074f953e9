-- The quarantined rows that are complete JSON objects.
arrived AS (
    SELECT table_name, j ->> 'post_id' AS post_id, j ->> 'title' AS title, j ->> 'author' AS author,
        try_cast(j ->> 'score' AS INTEGER) AS score, try_cast(j ->> 'upvote_ratio' AS DOUBLE) AS upvote_ratio,
        try_cast(j ->> 'comments' AS INTEGER) AS comments, j ->> 'flair' AS flair, j ->> 'is_video' AS is_video,
        j ->> 'is_self' AS is_self, j ->> 'domain' AS domain, j ->> 'url' AS url, j ->> 'created_utc' AS created_utc,
        j ->> 'selftext' AS selftext, try_cast(j ->> 'extracted_time' AS TIMESTAMPTZ) AS extracted_time
    FROM (SELECT table_name, CASE WHEN json_valid(raw_data) THEN raw_data END::JSON AS j FROM quarantine_log)
    WHERE json_type(j) = 'OBJECT'
)
