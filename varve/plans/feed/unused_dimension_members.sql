-- uses: states
SELECT dimension, member, count(DISTINCT post_id) AS former_posts, max(_commit_version) AS last_version
FROM states UNPIVOT (member FOR dimension IN (author, flair, domain))
WHERE present GROUP BY ALL HAVING max(ended) < 1e18
