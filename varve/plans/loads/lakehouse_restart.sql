-- uses: sightings, checked, batch_latest_passing, merged
SELECT 'raw' AS table_name, count(*) AS row_count FROM checked WHERE NOT failing
UNION ALL SELECT 'quarantine', count(*) FROM checked WHERE failing
UNION ALL SELECT 'clean', count(DISTINCT post_id) FROM written
UNION ALL SELECT 'fact', count(DISTINCT post_id) FROM written
UNION ALL SELECT 'changes', count(*) + count(*) FILTER (write_no > 1) FROM written
UNION ALL SELECT 'dim_authors', count(DISTINCT author) FROM written
UNION ALL SELECT 'dim_flairs', count(DISTINCT flair) FROM written
UNION ALL SELECT 'dim_domains', count(DISTINCT domain) FROM written
