-- uses: fetches
WITH posts AS (
    SELECT nullif(post ->> 'id', '') AS post_id, try_cast(post ->> 'score' AS INTEGER) AS score,
        try_cast(post ->> 'upvote_ratio' AS DOUBLE) AS upvote_ratio, try_cast(post ->> 'num_comments' AS INTEGER) AS comments,
        nullif(post ->> 'link_flair_text', '') AS flair, nullif(post ->> 'domain', '') AS domain,
        CASE WHEN (post ->> 'is_self') = 'true' THEN 'text' WHEN (post ->> 'is_video') = 'true' THEN 'video' ELSE 'Others' END AS format,
        nullif(post ->> 'url', '') AS url, to_timestamp(floor(try_cast(post ->> 'created_utc' AS DOUBLE))) AS created_utc,
        fetched_at AS extracted_time, fetched_at >= TIMESTAMPTZ '2026-03-07 00:00:00+00' AS is_second
    FROM entries
    WHERE outcome = 'ok' AND NOT regexp_full_match(
        post ->> 'title', '(["''\\\s\v\pZ\x1c-\x1f\x{85}\x{2018}\x{2019}\x{201C}\x{201D}\x{200B}]|&(quot|apos|nbsp|#39|#34|#x200B);)*'
    )
),
candidates AS (
    SELECT * FROM posts WHERE post_id IS NOT NULL AND coalesce(upvote_ratio BETWEEN 0 AND 1, true)
    QUALIFY row_number() OVER (
        PARTITION BY post_id, is_second
        ORDER BY extracted_time DESC, score DESC, upvote_ratio DESC, comments DESC, flair DESC, domain DESC, format DESC,
            url DESC, created_utc DESC
    ) = 1
),
written AS (
    SELECT * FROM candidates WINDOW w AS (PARTITION BY post_id ORDER BY is_second)
    QUALIFY row_number() OVER w = 1 OR score <> lag(score) OVER w OR comments <> lag(comments) OVER w
        OR upvote_ratio <> lag(upvote_ratio) OVER w
)
SELECT * EXCLUDE (is_second) FROM written QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY is_second DESC) = 1
