SELECT batch_no, count(*) AS row_count, count(delay) AS timed_rows, min(delay) AS min_seconds,
    median(delay) AS median_seconds, quantile_disc(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds
FROM (SELECT batch_no, (epoch_us(load_time) - epoch_us(extracted_time)) // 1000000 AS delay FROM post_extracts)
GROUP BY batch_no
