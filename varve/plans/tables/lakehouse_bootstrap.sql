WITH raw AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (line_id, batch_no) FROM post_extracts)),
clean AS (SELECT column_name, column_type FROM (DESCRIBE stored_posts)),
declared AS (
    SELECT 'raw' AS table_name, * FROM raw
    UNION ALL SELECT 'clean', * FROM clean
    UNION ALL SELECT 'fact', * FROM clean WHERE column_name NOT IN ('is_video', 'is_self', 'load_time')
    UNION ALL VALUES
        ('fact', 'format', 'VARCHAR'),
        ('dim_authors', 'author', 'VARCHAR'), ('dim_authors', 'update_time', 'TIMESTAMP'),
        ('dim_flairs', 'flair', 'VARCHAR'), ('dim_flairs', 'update_time', 'TIMESTAMP'),
        ('dim_domains', 'domain', 'VARCHAR'), ('dim_domains', 'update_time', 'TIMESTAMP'),
        ('quarantine', 'table_name', 'VARCHAR'), ('quarantine', 'batch_id', 'VARCHAR'),
        ('quarantine', 'violated_rules', 'VARCHAR'), ('quarantine', 'raw_data', 'VARCHAR'),
        ('quarantine', 'ingestion_time', 'TIMESTAMP')
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
    CASE table_name WHEN 'clean' THEN (SELECT count(*) FROM stored_posts) ELSE 0 END AS row_count
FROM declared
