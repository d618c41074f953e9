WITH RECURSIVE edges AS (
    SELECT DISTINCT author, domain FROM stored_posts WHERE is_self IS NOT TRUE AND domain IS NOT NULL AND author <> '[deleted]'
),
weighted AS (
    SELECT 1 AS iteration, author, domain, 1::DOUBLE AS weight FROM edges
    UNION ALL
    SELECT iteration + 1, author, domain, sum(authority) OVER (PARTITION BY author)
    FROM (SELECT *, sum(weight) OVER (PARTITION BY domain) / sum(weight) OVER () AS authority FROM weighted WHERE iteration < 20)
)
SELECT domain, count(*) AS authors, sum(weight) / sum(sum(weight)) OVER () AS authority
FROM weighted WHERE iteration = 20 GROUP BY domain
