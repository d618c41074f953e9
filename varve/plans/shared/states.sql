-- The distinct changes that set a post's state, each with the version that ends it.
states AS (
    SELECT *, _change_type <> 'delete' AS present,
        coalesce(lead(_commit_version) OVER (PARTITION BY post_id ORDER BY _commit_version, _change_type), 1e18) AS ended
    FROM (SELECT DISTINCT * FROM post_changes WHERE _change_type IN ('delete', 'insert', 'update_postimage'))
)
