-- uses: with_and_without, checked, batch_latest, merged
WITH shown AS (
    SELECT table_name, post_id[1] AS side, post_id[2:] AS post_id,
        struct_pack(title, author, score, upvote_ratio, comments, flair, domain, url, selftext, extracted_time) AS post
    FROM (
        SELECT 'clean' AS table_name, * FROM written WHERE is_final
        UNION ALL SELECT 'fact', * FROM written
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
    )
)
SELECT table_name, post_id, if(mended.side IS NULL, 'removed', 'corrected') AS action,
    unnest(if(mended.side IS NULL, loaded.post, mended.post))
FROM (FROM shown WHERE side = '+') loaded LEFT JOIN (FROM shown WHERE side = '-') mended USING (table_name, post_id)
WHERE loaded.post IS DISTINCT FROM mended.post
