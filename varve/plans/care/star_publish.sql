SELECT edition, post_id, title, author, score, upvote_ratio, comments, flair, domain,
    CASE WHEN is_self THEN 'text' WHEN is_video THEN 'video' ELSE 'Others' END AS format,
    url, created_utc, selftext, extracted_time,
    max(_commit_timestamp) FILTER (author IS NOT NULL) OVER (PARTITION BY edition, author) AS author_updated,
    max(_commit_timestamp) FILTER (flair IS NOT NULL) OVER (PARTITION BY edition, flair) AS flair_updated,
    max(_commit_timestamp) FILTER (domain IS NOT NULL) OVER (PARTITION BY edition, domain) AS domain_updated
FROM (SELECT 1 AS edition, * FROM post_changes WHERE _commit_version <= 4 UNION ALL SELECT 2, * FROM post_changes)
WHERE _change_type IN ('insert', 'update_postimage')
QUALIFY row_number() OVER (
    PARTITION BY edition, post_id ORDER BY extracted_time DESC NULLS LAST, _commit_version DESC, _change_type DESC
) = 1
