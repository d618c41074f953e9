-- uses: states
WITH versions AS (
    SELECT post_id, _commit_version, list(_change_type) AS kinds,
        any_value((score, comments, upvote_ratio, extracted_time)) FILTER (_change_type = 'update_preimage') AS pre_image,
        max(extracted_time) FILTER (_change_type = 'update_postimage')
            < max(extracted_time) FILTER (_change_type = 'update_preimage') AS went_back
    FROM post_changes GROUP BY ALL
)
SELECT * FROM (
    SELECT v.post_id, v._commit_version, unnest([
        CASE WHEN len(kinds) > list_unique(kinds) THEN 'repeated_row' END,
        CASE WHEN list_contains(kinds, 'update_preimage') <> list_contains(kinds, 'update_postimage') THEN 'unpaired_update' END,
        CASE WHEN list_contains(kinds, 'insert') AND NOT list_contains(kinds, 'delete') AND present THEN 'double_insert' END,
        CASE WHEN list_has_any(kinds, ['delete', 'update_preimage', 'update_postimage']) AND present IS NOT TRUE THEN 'unknown_post' END,
        CASE WHEN present AND list_contains(kinds, 'update_preimage')
                  AND pre_image IS DISTINCT FROM (score, comments, upvote_ratio, extracted_time) THEN 'preimage_mismatch' END,
        CASE WHEN went_back THEN 'went_back' END
    ]) AS problem
    FROM versions v
    LEFT JOIN states s ON s.post_id = v.post_id AND s._commit_version < v._commit_version AND s.ended >= v._commit_version
)
WHERE problem IS NOT NULL
