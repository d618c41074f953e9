-- The placed fields as raw rows. The batch is the run that loads the file; the line number breaks ties by value.
parsed AS (
    SELECT placed.*, f[1] AS post_id, f[2] AS title, f[3] AS author,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INTEGER) END AS score,
        try_cast(f[5] AS DOUBLE) AS upvote_ratio,
        CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN try_cast(f[6] AS INTEGER) END AS comments,
        f[7] AS flair, f[8] AS is_video, f[9] AS is_self, f[10] AS domain, f[11] AS url, f[12] AS created_utc,
        f[13] AS selftext,
        timezone('UTC', try_strptime(f[14], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) AS extracted_time,
        (landed_at >= TIMESTAMPTZ '2026-03-07 00:00:00+00')::INTEGER AS batch_no
    FROM placed JOIN csv_drops USING (drop_id)
),
arrived AS (
    SELECT *, row_number() OVER (
        ORDER BY title NULLS FIRST, author NULLS FIRST, score NULLS FIRST, upvote_ratio NULLS FIRST, comments NULLS FIRST,
            flair NULLS FIRST, is_video NULLS FIRST, is_self NULLS FIRST, domain NULLS FIRST, url NULLS FIRST,
            created_utc NULLS FIRST, selftext NULLS FIRST
    ) AS line_id
    FROM parsed
)
