WITH shares AS (
    SELECT month_start, domain, count(*) AS posts, coalesce(sum(score), 0)::BIGINT AS score_sum,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM (SELECT *, date_trunc('month', timezone('UTC', created_utc))::DATE AS month_start FROM stored_posts)
    WHERE domain IS NOT NULL AND month_start IS NOT NULL AND is_self IS NOT TRUE
    GROUP BY month_start, domain
)
SELECT s.*, CASE WHEN s.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM shares) THEN coalesce(p.share, 0) END AS previous_share
FROM shares s LEFT JOIN shares p ON p.domain = s.domain AND p.month_start = s.month_start - INTERVAL 1 MONTH
