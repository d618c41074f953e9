-- uses: linked
SELECT p.post_id, link, count(*) OVER (PARTITION BY p.post_id) AS earlier_posts, e.post_id AS original_post_id,
    (epoch_us(p.created_utc) - epoch_us(e.created_utc)) // 1000000 AS seconds_after,
    coalesce(p.author = e.author AND p.author <> '[deleted]', false) AS same_author, p.score::BIGINT - e.score AS score_gain
FROM linked p JOIN linked e USING (link)
WHERE epoch_us(p.created_utc) - epoch_us(e.created_utc) <= 168 * 3600000000
    AND (e.created_utc, e.post_id) < (p.created_utc, p.post_id)
QUALIFY row_number() OVER (PARTITION BY p.post_id ORDER BY e.created_utc, e.post_id) = 1
