-- uses: sightings, checked, batch_latest, merged
SELECT post_id, title, author, score, upvote_ratio, comments, flair, typed_video AS is_video, typed_self AS is_self,
    domain, url, typed_created AS created_utc, selftext, extracted_time, load_time
FROM written WHERE is_final
