SELECT dimension, member, max(_commit_timestamp) AS update_time
FROM post_changes UNPIVOT (member FOR dimension IN (author, flair, domain))
WHERE _change_type IN ('insert', 'update_postimage')
GROUP BY ALL
