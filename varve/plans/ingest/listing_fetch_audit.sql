-- uses: fetches
SELECT fetch_id, community, outcome,
    CASE WHEN http_status < 400 THEN len(children) END::INTEGER AS entries,
    CASE WHEN http_status < 400 THEN list_unique(list_transform(children, lambda c: json_extract_string(c, '$.data.id'))) END::INTEGER AS distinct_posts
FROM fetches
