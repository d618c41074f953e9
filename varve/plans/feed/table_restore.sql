-- uses: states
WITH posts AS (SELECT * EXCLUDE (load_time, update_time, _change_type, _commit_timestamp, present) FROM states WHERE present),
latest AS (SELECT * EXCLUDE (_commit_version, ended) FROM posts WHERE ended = 1e18),
wanted AS (SELECT * EXCLUDE (_commit_version, ended) FROM posts WHERE _commit_version <= 7 AND ended > 7)
SELECT *, (SELECT max(_commit_version) + 1 FROM post_changes) AS _commit_version
FROM (
    SELECT *, CASE WHEN post_id IN (SELECT post_id FROM wanted) THEN 'update_preimage' ELSE 'delete' END AS _change_type
    FROM (FROM latest EXCEPT FROM wanted)
    UNION ALL
    SELECT *, CASE WHEN post_id IN (SELECT post_id FROM latest) THEN 'update_postimage' ELSE 'insert' END
    FROM (FROM wanted EXCEPT FROM latest)
)
