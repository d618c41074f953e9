WITH posts AS (
    SELECT author, date_trunc('week', timezone('UTC', created_utc))::DATE AS week_start
    FROM stored_posts WHERE author <> '[deleted]' AND created_utc IS NOT NULL
),
cohorts AS (
    SELECT author, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_authors
    FROM posts GROUP BY author
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT author) AS active_authors,
    cohort_authors, count(DISTINCT author) / cohort_authors AS retention
FROM posts JOIN cohorts USING (author) GROUP BY 1, 2, cohort_authors
