-- uses: states
WITH written AS (
    SELECT *, CASE WHEN is_self THEN 'text' WHEN is_video THEN 'video' ELSE 'Others' END AS format
    FROM states WHERE present
),
fact AS (
    SELECT * FROM written
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, _commit_version DESC, _change_type DESC) = 1
),
clean AS (SELECT * FROM written WHERE ended = 1e18)
SELECT post_id, 'surplus' AS difference, NULL AS unequal_columns FROM fact ANTI JOIN clean USING (post_id)
UNION ALL
SELECT post_id, 'unequal', concat_ws(',',
    CASE WHEN fact.title IS DISTINCT FROM clean.title THEN 'title' END,
    CASE WHEN fact.author IS DISTINCT FROM clean.author THEN 'author' END,
    CASE WHEN fact.score IS DISTINCT FROM clean.score THEN 'score' END,
    CASE WHEN fact.upvote_ratio IS DISTINCT FROM clean.upvote_ratio THEN 'upvote_ratio' END,
    CASE WHEN fact.comments IS DISTINCT FROM clean.comments THEN 'comments' END,
    CASE WHEN fact.flair IS DISTINCT FROM clean.flair THEN 'flair' END,
    CASE WHEN fact.domain IS DISTINCT FROM clean.domain THEN 'domain' END,
    CASE WHEN fact.format IS DISTINCT FROM clean.format THEN 'format' END,
    CASE WHEN fact.url IS DISTINCT FROM clean.url THEN 'url' END,
    CASE WHEN fact.created_utc IS DISTINCT FROM clean.created_utc THEN 'created_utc' END,
    CASE WHEN fact.selftext IS DISTINCT FROM clean.selftext THEN 'selftext' END,
    CASE WHEN fact.extracted_time IS DISTINCT FROM clean.extracted_time THEN 'extracted_time' END
) AS unequal_columns
FROM fact JOIN clean USING (post_id) WHERE unequal_columns <> ''
