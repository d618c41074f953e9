-- uses: sightings, checked, latest
SELECT * FROM (
    SELECT post_id, unnest(['title', 'author', 'flair', 'domain', 'url', 'selftext']) AS column_name,
        unnest([s.title, s.author, s.flair, s.domain, s.url, s.selftext]) AS stored_value,
        unnest([l.title, l.author, l.flair, l.domain, l.url, l.selftext]) AS seen_value, line_id
    FROM stored_posts s JOIN latest l USING (post_id)
    WHERE (s.score <> l.score OR s.comments <> l.comments OR s.upvote_ratio <> l.upvote_ratio) IS NOT TRUE
)
WHERE stored_value IS DISTINCT FROM seen_value
