-- uses: records, by_header, csv_rows
SELECT drop_id, post_id, title, author, score, upvote_ratio, comments, flair, is_video, is_self,
    domain, url, created_utc, selftext, extracted_time,
    nullif(array_to_string(list_transform(header, lambda n, i: CASE WHEN NOT list_contains(known, n) THEN n || '=' || fields[i] END), ';'), '') AS extras
FROM parsed
