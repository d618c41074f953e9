-- uses: linked
WITH RECURSIVE postings AS (
    SELECT author, link, min(author) OVER (PARTITION BY link) AS first_author
    FROM (SELECT DISTINCT author, link FROM linked WHERE author <> '[deleted]')
    QUALIFY count(*) OVER (PARTITION BY link) > 1
),
edges AS (SELECT author AS a, first_author AS b FROM postings UNION SELECT first_author, author FROM postings),
reached AS (
    SELECT a AS author, a AS origin FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = author AND b > origin
),
members AS (SELECT author, min(origin) AS group_author FROM reached GROUP BY author)
SELECT author, group_author, count(*) OVER (PARTITION BY group_author) AS group_size, count(*) AS shared_links
FROM members JOIN postings USING (author) GROUP BY author, group_author
