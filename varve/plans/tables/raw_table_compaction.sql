SELECT timezone('UTC', extracted_time)::DATE AS extracted_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT post_id) AS posts,
    count(*) FILTER (timezone('UTC', load_time)::DATE - timezone('UTC', extracted_time)::DATE > 1) AS late_rows
FROM (
    SELECT * EXCLUDE (line_id, batch_no, load_time), count(*) AS copies, arg_min(load_time, line_id) AS load_time
    FROM post_extracts GROUP BY ALL
)
GROUP BY 1
