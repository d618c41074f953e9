-- The records of the archived CSV files as lists of fields; record 0 is the header.
tokens AS (
    SELECT drop_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT drop_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS parts
        FROM csv_drops WHERE file_path LIKE '%.csv'
    )
),
cells AS (
    SELECT drop_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (suffix(token, chr(10))) OVER (PARTITION BY drop_id ORDER BY place DESC) AS lines_to_end
    FROM tokens
),
records AS (
    SELECT drop_id, row_number() OVER (PARTITION BY drop_id ORDER BY lines_to_end DESC) - 1 AS record_no,
        list(nullif(CASE WHEN prefix(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') ORDER BY place) AS fields
    FROM cells GROUP BY drop_id, lines_to_end HAVING count(*) > 1 OR max(cell) <> ''
),
post_columns AS (
    SELECT ['post_id', 'title', 'author', 'score', 'upvote_ratio', 'comments', 'flair', 'is_video', 'is_self',
            'domain', 'url', 'created_utc', 'selftext', 'extracted_time'] AS known
)
