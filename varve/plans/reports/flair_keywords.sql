WITH words AS (
    SELECT flair, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'))) AS word
    FROM stored_posts WHERE flair IS NOT NULL
),
pairs AS (
    SELECT flair, word, count(*) AS posts, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_posts
    FROM words GROUP BY flair, word
)
SELECT flair, (row_number() OVER (PARTITION BY flair ORDER BY posts DESC, word))::INTEGER AS rank, word, posts, all_posts
FROM pairs WHERE 2 * posts > all_posts QUALIFY rank <= 20
