-- uses: states
WITH marked AS (
    SELECT *, lead(_commit_timestamp) OVER w AS next_time, row_number() OVER w AS step,
        (present, title, author, flair) IS DISTINCT FROM lag((present, title, author, flair)) OVER w AS opens
    FROM states WINDOW w AS (PARTITION BY post_id ORDER BY _commit_version, _change_type)
),
numbered AS (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY post_id ORDER BY step))::INTEGER AS period_no FROM marked WHERE present)
SELECT post_id, period_no, title, author, flair, first(_commit_timestamp ORDER BY step) AS valid_from,
    last(next_time ORDER BY step) AS valid_to, bool_or(next_time IS NULL) AS is_current
FROM numbered GROUP BY ALL
