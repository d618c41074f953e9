-- uses: erased, checked, batch_latest_passing, merged
SELECT table_name, author, count(*) AS row_count, count(*) FILTER (selftext <> '[deleted]') AS bodies
FROM (
    SELECT if(failing, 'quarantine', 'raw') AS table_name, author, selftext FROM checked
    UNION ALL SELECT 'clean', author, selftext FROM written WHERE is_final
    UNION ALL SELECT 'changes', author, selftext FROM written
    UNION ALL SELECT 'changes', author, selftext FROM written WHERE NOT is_final
    UNION ALL SELECT DISTINCT 'dim_authors', author, NULL FROM written WHERE author IS NOT NULL
    UNION ALL SELECT 'fact', author, selftext FROM written
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, batch_no DESC) = 1
)
GROUP BY ALL
