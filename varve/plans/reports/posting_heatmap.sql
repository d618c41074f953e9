WITH cells AS (SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS hour FROM range(168)),
posts AS (SELECT *, timezone('UTC', created_utc) + INTERVAL 8 HOUR AS local_time FROM stored_posts)
SELECT weekday, hour, count(post_id) AS posts, avg(score) AS mean_score, avg(comments) AS mean_comments,
    list_sort(list(score), 'ASC', 'NULLS LAST')[(9 * count(score) + 9) // 10] AS p90_score
FROM cells LEFT JOIN posts ON weekday = isodow(local_time) AND hour = hour(local_time)
GROUP BY weekday, hour
