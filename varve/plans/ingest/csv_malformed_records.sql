-- uses: records, by_position, csv_rows
SELECT drop_id, count(fields) AS records,
    count(*) FILTER (len(fields) < 14) AS short_records,
    count(*) FILTER (len(fields) > 14) AS long_records,
    count(*) FILTER (
        len(fields) = 14 AND [f[4] IS NULL, f[5] IS NULL, f[6] IS NULL, f[14] IS NULL]
            <> [score IS NULL, upvote_ratio IS NULL, comments IS NULL, extracted_time IS NULL]
    ) AS bad_value_records
FROM csv_drops LEFT JOIN parsed USING (drop_id)
WHERE file_path LIKE '%.csv'
GROUP BY drop_id
