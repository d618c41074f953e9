-- uses: records, by_header, csv_rows, checked
SELECT drop_id, columns_match,
    CASE WHEN bad > 0 THEN 'row_errors' WHEN columns_match THEN 'passed' ELSE 'table_error' END AS outcome,
    CASE outcome WHEN 'table_error' THEN 0 ELSE total - bad END AS appended, total - appended AS quarantined
FROM (
    SELECT drop_id, list_sort(list_distinct(h.fields)) = list_sort(c.known) AS columns_match,
        count(failing) AS total, count(*) FILTER (failing) AS bad
    FROM records h LEFT JOIN checked USING (drop_id), post_columns c
    WHERE h.record_no = 0 GROUP BY ALL
)
