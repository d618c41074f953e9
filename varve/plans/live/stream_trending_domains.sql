WITH listed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, extracted_time, 'UTC') - to_hours(unnest([0, 6, 12, 18])) AS window_start, domain, post_id
    FROM post_extracts
    WHERE post_id IS NOT NULL AND domain IS NOT NULL AND extracted_time IS NOT NULL AND is_self IS DISTINCT FROM 'True'
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT post_id) DESC, domain))::INTEGER AS rank,
    domain, count(DISTINCT post_id) AS posts
FROM listed GROUP BY window_start, domain QUALIFY rank <= 5
