-- The sightings with the verdict of each rule and their typed values.
checked AS (
    SELECT *,
        created_utc IS NOT NULL AND NOT (
            regexp_full_match(created_utc, '\d{4}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?')
            AND created_utc NOT LIKE '0000%'
            AND try_strptime(created_utc, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        ) AS bad_time,
        coalesce(is_video NOT IN ('True', 'False'), false) AS bad_video,
        coalesce(is_self NOT IN ('True', 'False'), false) AS bad_self,
        coalesce(upvote_ratio NOT BETWEEN 0 AND 1, false) AS bad_ratio,
        post_id IS NULL OR title IS NULL OR bad_time OR bad_video OR bad_self OR bad_ratio AS failing,
        CASE WHEN regexp_full_match(is_video, '(?i)[\s\v]*(true|t|yes|y|1)[\s\v]*') THEN true
             WHEN regexp_full_match(is_video, '(?i)[\s\v]*(false|f|no|n|0)[\s\v]*') THEN false END AS typed_video,
        CASE WHEN regexp_full_match(is_self, '(?i)[\s\v]*(true|t|yes|y|1)[\s\v]*') THEN true
             WHEN regexp_full_match(is_self, '(?i)[\s\v]*(false|f|no|n|0)[\s\v]*') THEN false END AS typed_self,
        CASE WHEN NOT bad_time AND regexp_full_match(created_utc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             THEN timezone('UTC', try_strptime(created_utc, '%Y-%m-%d %H:%M:%S')) END AS typed_created
    FROM arrived
)
